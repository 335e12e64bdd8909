SELECT transaction_hash, log_index, commitmentIndex, CAST(bid AS DOUBLE) / 1e18 AS bid_eth,
       decayEndTimeStamp - decayStartTimeStamp AS decay_range,
       decayEndTimeStamp - dispatchTimestamp AS dispatch_range,
       m AS decay_multiplier, m * (CAST(bid AS DOUBLE) / 1e18) AS decayed_bid_eth
FROM (
    SELECT transaction_hash, log_index, commitmentIndex, bid, decayStartTimeStamp, decayEndTimeStamp,
           dispatchTimestamp,
           CASE WHEN decayEndTimeStamp = decayStartTimeStamp THEN NULL
                ELSE CAST(decayEndTimeStamp - dispatchTimestamp AS DOUBLE)
                     / CAST(decayEndTimeStamp - decayStartTimeStamp AS DOUBLE) END AS m
    FROM openedcommitmentstored
    QUALIFY row_number() OVER (PARTITION BY transaction_hash, log_index ORDER BY landed_at) = 1
)
