-- The commitments view: stage logs counted once each, inner-joined on
-- commitmentIndex, then joined to one L1 row per hash on '0x' || txnHash.
WITH u AS (
    SELECT transaction_hash, log_index, commitmentIndex, committer, commitmentDigest
    FROM unopenedcommitmentstored
    QUALIFY row_number() OVER (PARTITION BY transaction_hash, log_index ORDER BY landed_at) = 1
),
o AS (
    SELECT transaction_hash, log_index, commitmentIndex, bidder, commitmentSignature, bid, blockNumber,
           bidHash, decayStartTimeStamp, decayEndTimeStamp, dispatchTimestamp, txnHash, revertingTxHashes,
           bidSignature, sharedSecretKey, block_number, "timestamp"
    FROM openedcommitmentstored
    QUALIFY row_number() OVER (PARTITION BY transaction_hash, log_index ORDER BY landed_at) = 1
),
p AS (
    SELECT transaction_hash, log_index, commitmentIndex, isSlash
    FROM commitmentprocessed
    QUALIFY row_number() OVER (PARTITION BY transaction_hash, log_index ORDER BY landed_at) = 1
),
l1 AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY hash
            ORDER BY block_number DESC, block_hash DESC, extra_data DESC NULLS LAST, "to" DESC NULLS LAST,
                     "from" DESC, nonce DESC, "type" DESC, "timestamp" DESC, base_fee_per_gas DESC,
                     gas_used_block DESC, parent_beacon_block_root DESC,
                     max_priority_fee_per_gas DESC NULLS LAST, max_fee_per_gas DESC NULLS LAST,
                     effective_gas_price DESC, gas_used DESC) AS rn
        FROM l1_transactions
    ) WHERE rn = 1
),
j AS (
    SELECT u.commitmentIndex, u.committer, u.commitmentDigest, o.bidder, p.isSlash, o.commitmentSignature,
           o.bid, o.blockNumber AS inc_block_number, o.bidHash, o.decayStartTimeStamp, o.decayEndTimeStamp,
           '0x' || o.txnHash AS txnHash, o.revertingTxHashes, o.bidSignature, o.sharedSecretKey, o.block_number,
           l1.block_number AS block_number_l1, l1.extra_data AS extra_data_l1, l1."to" AS to_l1,
           l1."from" AS from_l1, l1.nonce AS nonce_l1, l1."type" AS type_l1, l1.block_hash AS block_hash_l1,
           l1."timestamp" AS timestamp_l1, l1.base_fee_per_gas AS base_fee_per_gas_l1,
           l1.gas_used_block AS gas_used_block_l1, l1.parent_beacon_block_root,
           l1.max_priority_fee_per_gas AS max_priority_fee_per_gas_l1, l1.max_fee_per_gas AS max_fee_per_gas_l1,
           l1.effective_gas_price AS effective_gas_price_l1, l1.gas_used AS gas_used_l1,
           make_timestamp(o."timestamp" * 1000) AS date,
           CAST(o.bid AS DOUBLE) / 1e18 AS bid_eth,
           o.decayEndTimeStamp - o.dispatchTimestamp AS dispatch_range,
           CASE WHEN o.decayEndTimeStamp = o.decayStartTimeStamp THEN NULL
                ELSE CAST(o.decayEndTimeStamp - o.dispatchTimestamp AS DOUBLE)
                     / CAST(o.decayEndTimeStamp - o.decayStartTimeStamp AS DOUBLE) END AS decay_multiplier,
           substr(l1.extra_data, 3) AS hexdigits
    FROM u
    JOIN o ON u.commitmentIndex = o.commitmentIndex
    JOIN p ON u.commitmentIndex = p.commitmentIndex
    JOIN l1 ON l1.hash = '0x' || o.txnHash
)
SELECT commitmentIndex, committer, commitmentDigest, bidder, isSlash, commitmentSignature, bid, inc_block_number,
       bidHash, decayStartTimeStamp, decayEndTimeStamp, txnHash, revertingTxHashes, bidSignature, sharedSecretKey,
       block_number, block_number_l1, extra_data_l1, to_l1, from_l1, nonce_l1, type_l1, block_hash_l1, timestamp_l1,
       base_fee_per_gas_l1, gas_used_block_l1, parent_beacon_block_root, max_priority_fee_per_gas_l1,
       max_fee_per_gas_l1, effective_gas_price_l1, gas_used_l1, date, bid_eth,
       decay_multiplier * bid_eth AS decayed_bid_eth, dispatch_range, decay_multiplier,
       CASE WHEN hexdigits IS NULL OR NOT regexp_matches(hexdigits, '^([0-9a-fA-F]{2})*$') THEN NULL
            ELSE coalesce(
                try(decode(unhex(hexdigits))),
                array_to_string(list_transform(regexp_extract_all(hexdigits, '..'), lambda x: chr(('0x' || x)::INTEGER)), '')
            ) END AS builder_graffiti
FROM j
