WITH m AS (
    SELECT DISTINCT lower(CASE WHEN starts_with(txnHash, '0x') THEN txnHash ELSE '0x' || txnHash END) AS hash, committer
    FROM openedcommitmentstored
),
rows AS (
    SELECT c.*, EXISTS (SELECT 1 FROM m WHERE m.hash = c.hash) AS is_preconf FROM l1_chain_txs c
)
SELECT block_number, count(*) AS txs, CAST(count_if(is_preconf) AS BIGINT) AS preconf_txs,
       (SELECT count(DISTINCT m.committer) FROM m JOIN l1_chain_txs c2 ON c2.hash = m.hash
        WHERE c2.block_number = rows.block_number) AS providers,
       CAST(coalesce(sum(CASE WHEN is_preconf THEN gas_used END), 0) AS BIGINT) AS preconf_gas,
       max(gas_used_block) AS gas_used_block
FROM rows
GROUP BY block_number
HAVING count_if(is_preconf) > 0
