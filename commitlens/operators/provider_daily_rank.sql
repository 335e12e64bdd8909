SELECT day, committer, total_decayed_bid_eth,
       CAST(row_number() OVER (PARTITION BY day ORDER BY total_decayed_bid_eth DESC, committer ASC) AS INTEGER) AS rank
FROM (
    SELECT CAST(date AS DATE) AS day, committer, coalesce(sum(decayed_bid_eth), 0) AS total_decayed_bid_eth
    FROM commitments_view GROUP BY 1, 2
)
