SELECT bidder, CAST(date AS DATE) AS day, count(*) AS commitments, count(DISTINCT bidHash) AS bids,
       coalesce(sum(bid_eth), 0) AS total_bid_eth, CAST(count_if(isSlash) AS BIGINT) AS slashes
FROM commitments_view
GROUP BY 1, 2
