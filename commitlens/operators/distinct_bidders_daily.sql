SELECT make_timestamp("timestamp" * 1000)::DATE AS day, count(DISTINCT bidder) AS bidders,
       count(DISTINCT committer) AS providers, count(DISTINCT commitmentIndex) AS commitments,
       count(DISTINCT bidHash) AS bids
FROM openedcommitmentstored
GROUP BY 1
