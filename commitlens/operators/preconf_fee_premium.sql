WITH wanted AS (
    SELECT DISTINCT lower(CASE WHEN starts_with(txnHash, '0x') THEN txnHash ELSE '0x' || txnHash END) AS hash
    FROM openedcommitmentstored
),
t AS (
    SELECT make_timestamp(c."timestamp" * 1000000)::DATE AS day, c.effective_gas_price - c.base_fee_per_gas AS tip,
           w.hash IS NOT NULL AS is_preconf
    FROM l1_chain_txs c LEFT JOIN wanted w ON c.hash = w.hash
    WHERE c."type" >= 2
)
SELECT day, CAST(count_if(is_preconf) AS BIGINT) AS preconf_txs, CAST(count_if(NOT is_preconf) AS BIGINT) AS other_txs,
       avg(CASE WHEN is_preconf THEN tip END) AS preconf_avg_tip, avg(CASE WHEN NOT is_preconf THEN tip END) AS other_avg_tip
FROM t
GROUP BY 1
