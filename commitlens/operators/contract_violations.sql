SELECT commitmentIndex, bidHash, violations FROM (
    SELECT commitmentIndex, bidHash, list_filter([
        CASE WHEN commitmentIndex IS NULL THEN 'commitmentIndex' END,
        CASE WHEN committer IS NULL THEN 'committer' END,
        CASE WHEN commitmentDigest IS NULL THEN 'commitmentDigest' END,
        CASE WHEN bidder IS NULL THEN 'bidder' END,
        CASE WHEN isSlash IS NULL THEN 'isSlash' END,
        CASE WHEN commitmentSignature IS NULL THEN 'commitmentSignature' END,
        CASE WHEN bid IS NULL THEN 'bid' END,
        CASE WHEN inc_block_number IS NULL THEN 'inc_block_number' END,
        CASE WHEN bidHash IS NULL THEN 'bidHash' END,
        CASE WHEN decayStartTimeStamp IS NULL THEN 'decayStartTimeStamp' END,
        CASE WHEN decayEndTimeStamp IS NULL THEN 'decayEndTimeStamp' END,
        CASE WHEN txnHash IS NULL THEN 'txnHash' END,
        CASE WHEN bidSignature IS NULL THEN 'bidSignature' END,
        CASE WHEN sharedSecretKey IS NULL THEN 'sharedSecretKey' END,
        CASE WHEN block_number IS NULL THEN 'block_number' END,
        CASE WHEN block_number_l1 IS NULL THEN 'block_number_l1' END,
        CASE WHEN to_l1 IS NULL THEN 'to_l1' END,
        CASE WHEN from_l1 IS NULL THEN 'from_l1' END,
        CASE WHEN nonce_l1 IS NULL THEN 'nonce_l1' END,
        CASE WHEN type_l1 IS NULL THEN 'type_l1' END,
        CASE WHEN block_hash_l1 IS NULL THEN 'block_hash_l1' END,
        CASE WHEN timestamp_l1 IS NULL THEN 'timestamp_l1' END,
        CASE WHEN base_fee_per_gas_l1 IS NULL THEN 'base_fee_per_gas_l1' END,
        CASE WHEN gas_used_block_l1 IS NULL THEN 'gas_used_block_l1' END,
        CASE WHEN parent_beacon_block_root IS NULL THEN 'parent_beacon_block_root' END,
        CASE WHEN max_priority_fee_per_gas_l1 IS NULL THEN 'max_priority_fee_per_gas_l1' END,
        CASE WHEN max_fee_per_gas_l1 IS NULL THEN 'max_fee_per_gas_l1' END,
        CASE WHEN effective_gas_price_l1 IS NULL THEN 'effective_gas_price_l1' END,
        CASE WHEN gas_used_l1 IS NULL THEN 'gas_used_l1' END,
        CASE WHEN date IS NULL THEN 'date' END,
        CASE WHEN bid_eth IS NULL THEN 'bid_eth' END,
        CASE WHEN decayed_bid_eth IS NULL THEN 'decayed_bid_eth' END,
        CASE WHEN dispatch_range IS NULL THEN 'dispatch_range' END,
        CASE WHEN decay_multiplier IS NULL THEN 'decay_multiplier' END,
        CASE WHEN builder_graffiti IS NULL THEN 'builder_graffiti' END
    ], lambda x: x IS NOT NULL) AS violations
    FROM commitments_view
)
WHERE len(violations) > 0
