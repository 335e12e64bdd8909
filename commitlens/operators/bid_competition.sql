SELECT bidHash, count(DISTINCT committer) AS providers, count(DISTINCT commitmentIndex) AS commitments,
       min(bidder) AS bidder, CAST(max(bid) AS DOUBLE) / 1e18 AS bid_eth
FROM openedcommitmentstored
GROUP BY 1
