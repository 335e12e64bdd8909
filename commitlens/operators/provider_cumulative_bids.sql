SELECT committer, day, daily_bid_eth,
       sum(daily_bid_eth) OVER (PARTITION BY committer ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_bid_eth
FROM (
    SELECT committer, CAST(date AS DATE) AS day, coalesce(sum(bid_eth), 0) AS daily_bid_eth
    FROM commitments_view GROUP BY 1, 2
)
