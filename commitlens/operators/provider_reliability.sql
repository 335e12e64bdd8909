WITH c AS (SELECT DISTINCT committer, commitmentIndex FROM unopenedcommitmentstored),
op AS (SELECT DISTINCT commitmentIndex FROM openedcommitmentstored),
pr AS (SELECT commitmentIndex, bool_or(isSlash) AS slashed FROM commitmentprocessed GROUP BY 1),
ontime AS (
    SELECT DISTINCT o.commitmentIndex FROM openedcommitmentstored o
    JOIN l1_chain_txs l ON l.hash = lower(CASE WHEN starts_with(o.txnHash, '0x') THEN o.txnHash ELSE '0x' || o.txnHash END)
    WHERE l.block_number = o.blockNumber
)
SELECT c.committer, count(*) AS committed,
       CAST(count_if(op.commitmentIndex IS NOT NULL) AS BIGINT) AS opened,
       CAST(count_if(op.commitmentIndex IS NOT NULL AND pr.commitmentIndex IS NOT NULL) AS BIGINT) AS processed,
       CAST(count_if(op.commitmentIndex IS NOT NULL AND pr.slashed) AS BIGINT) AS slashed,
       CAST(count_if(ontime.commitmentIndex IS NOT NULL) AS BIGINT) AS on_time,
       CASE WHEN count_if(op.commitmentIndex IS NOT NULL AND pr.commitmentIndex IS NOT NULL) = 0 THEN NULL
            ELSE CAST(count_if(op.commitmentIndex IS NOT NULL AND pr.slashed) AS DOUBLE)
                 / count_if(op.commitmentIndex IS NOT NULL AND pr.commitmentIndex IS NOT NULL) END AS slash_rate
FROM c
LEFT JOIN op USING (commitmentIndex)
LEFT JOIN pr USING (commitmentIndex)
LEFT JOIN ontime USING (commitmentIndex)
GROUP BY 1
