SELECT committer, CAST(date AS DATE) AS day, count(*) AS commitments, CAST(count_if(isSlash) AS BIGINT) AS slashes,
       CAST(count_if(isSlash) AS DOUBLE) / count(*) AS slash_rate,
       coalesce(sum(bid_eth), 0) AS total_bid_eth, coalesce(sum(decayed_bid_eth), 0) AS total_decayed_bid_eth
FROM commitments_view
GROUP BY 1, 2
