SELECT bidder, count(*) AS commitments, count(DISTINCT bidHash) AS bids, count(DISTINCT committer) AS providers,
       coalesce(sum(bid_eth), 0) AS total_bid_eth, coalesce(sum(decayed_bid_eth), 0) AS total_decayed_bid_eth,
       min(date) AS first_date, max(date) AS last_date
FROM commitments_view
GROUP BY 1
