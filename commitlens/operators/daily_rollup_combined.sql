-- The daily rollup of the two busiest bidders and providers over the last seven days of the view.
WITH chosen AS (
    SELECT * FROM commitments_view
    WHERE bidder IN (SELECT bidder FROM commitments_view GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 2)
      AND committer IN (SELECT committer FROM commitments_view GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 2)
      AND date >= (SELECT max(date) FROM commitments_view) - INTERVAL 7 DAY
)
SELECT strftime(CAST(date + INTERVAL 12 HOUR AS DATE), '%Y-%m-%d') || 'T00:00:00' AS group_by_value,
       count(*) AS preconf_count,
       coalesce(sum(bid_eth), 0) / count(*) AS average_bid,
       coalesce(sum(bid_eth), 0) AS total_bid,
       coalesce(sum(decayed_bid_eth), 0) AS total_decayed_bid,
       CAST(count_if(isSlash) AS BIGINT) AS slash_count
FROM chosen
GROUP BY 1
ORDER BY 1
