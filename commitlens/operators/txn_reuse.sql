SELECT lower(CASE WHEN starts_with(txnHash, '0x') THEN txnHash ELSE '0x' || txnHash END) AS txn_hash,
       count(DISTINCT bidHash) AS bids, count(DISTINCT bidder) AS bidders
FROM openedcommitmentstored
GROUP BY 1
HAVING count(DISTINCT bidHash) > 1
