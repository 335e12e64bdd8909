WITH RECURSIVE bids AS (
    SELECT DISTINCT bidder, lower(CASE WHEN starts_with(lower(txnHash), '0x') THEN txnHash ELSE '0x' || txnHash END) AS txn
    FROM openedcommitmentstored WHERE lower(txnHash) NOT IN ('', '0x')
),
links AS (SELECT DISTINCT a.bidder AS a, b.bidder AS b FROM bids a JOIN bids b USING (txn) WHERE a.bidder <> b.bidder),
reach AS (
    SELECT DISTINCT bidder AS a, bidder AS b FROM openedcommitmentstored
    UNION
    SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
)
SELECT a AS bidder, min(b) AS cluster, count(*) AS cluster_size FROM reach GROUP BY 1
