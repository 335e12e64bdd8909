SELECT committer, CAST(date AS DATE) AS day, count(*) AS rows,
       coalesce(sum(bid_eth - decayed_bid_eth), 0) AS lost_eth,
       CAST(count_if(decay_multiplier < 0) AS BIGINT) AS late_dispatch,
       CAST(count_if(decay_multiplier > 1) AS BIGINT) AS early_dispatch
FROM commitments_view
WHERE decay_multiplier IS NOT NULL
GROUP BY 1, 2
