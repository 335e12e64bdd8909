WITH logs AS (
    SELECT transaction_hash, log_index, commitmentIndex, bidder, committer, blockNumber, txnHash
    FROM openedcommitmentstored
    QUALIFY row_number() OVER (PARTITION BY transaction_hash, log_index ORDER BY landed_at) = 1
)
SELECT l.transaction_hash, l.log_index, l.commitmentIndex, l.bidder, l.committer, l.blockNumber,
       (SELECT bool_or(p.isSlash) FROM commitmentprocessed p WHERE p.commitmentIndex = l.commitmentIndex) AS slashed
FROM logs l
WHERE NOT EXISTS (
    SELECT 1 FROM l1_chain_txs c
    WHERE c.hash = lower(CASE WHEN starts_with(l.txnHash, '0x') THEN l.txnHash ELSE '0x' || l.txnHash END)
)
