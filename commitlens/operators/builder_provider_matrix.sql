SELECT builder_graffiti, committer, count(*) AS commitments, coalesce(sum(bid_eth), 0) AS total_bid_eth
FROM commitments_view
GROUP BY 1, 2
