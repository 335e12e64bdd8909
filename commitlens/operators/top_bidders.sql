SELECT CAST(row_number() OVER (ORDER BY total_bid_eth DESC, bidder ASC) AS INTEGER) AS rank, bidder, total_bid_eth, commitments
FROM (
    SELECT bidder, coalesce(sum(bid_eth), 0) AS total_bid_eth, count(*) AS commitments
    FROM commitments_view GROUP BY 1
)
ORDER BY rank
LIMIT 10
