WITH u AS (
    SELECT commitmentIndex, min("timestamp") AS first_unopened_ms,
           arg_min(committer, ("timestamp", committer)) AS committer
    FROM unopenedcommitmentstored GROUP BY 1
),
o AS (
    SELECT commitmentIndex, min("timestamp") AS first_opened_ms,
           arg_min(txnHash, ("timestamp", txnHash, blockNumber)) AS txnHash,
           arg_min(blockNumber, ("timestamp", txnHash, blockNumber)) AS target_block
    FROM openedcommitmentstored GROUP BY 1
),
p AS (SELECT commitmentIndex, min("timestamp") AS first_processed_ms, bool_or(isSlash) AS slashed FROM commitmentprocessed GROUP BY 1),
ids AS (
    SELECT commitmentIndex FROM unopenedcommitmentstored UNION SELECT commitmentIndex FROM openedcommitmentstored
    UNION SELECT commitmentIndex FROM commitmentprocessed
)
SELECT ids.commitmentIndex, u.committer, u.first_unopened_ms, o.first_opened_ms, p.first_processed_ms, p.slashed,
       o.target_block, c.block_number AS included_block
FROM ids
LEFT JOIN u USING (commitmentIndex)
LEFT JOIN o USING (commitmentIndex)
LEFT JOIN p USING (commitmentIndex)
LEFT JOIN l1_chain_txs c ON c.hash = lower(CASE WHEN starts_with(o.txnHash, '0x') THEN o.txnHash ELSE '0x' || o.txnHash END)
