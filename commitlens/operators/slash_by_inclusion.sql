WITH logs AS (
    SELECT transaction_hash, log_index, commitmentIndex, txnHash, blockNumber
    FROM openedcommitmentstored
    QUALIFY row_number() OVER (PARTITION BY transaction_hash, log_index ORDER BY landed_at) = 1
),
pr AS (SELECT commitmentIndex, bool_or(isSlash) AS slashed FROM commitmentprocessed GROUP BY 1),
x AS (
    SELECT CASE WHEN c.hash IS NULL THEN 'missing'
                WHEN c.block_number = l.blockNumber THEN 'on_time'
                WHEN c.block_number > l.blockNumber THEN 'late'
                ELSE 'early' END AS outcome, pr.slashed
    FROM logs l JOIN pr USING (commitmentIndex)
    LEFT JOIN l1_chain_txs c ON c.hash = lower(CASE WHEN starts_with(l.txnHash, '0x') THEN l.txnHash ELSE '0x' || l.txnHash END)
)
SELECT outcome, count(*) AS processed, CAST(count_if(slashed) AS BIGINT) AS slashed,
       CAST(count_if(slashed) AS DOUBLE) / count(*) AS slash_rate
FROM x GROUP BY 1
