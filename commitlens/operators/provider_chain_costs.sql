SELECT "from", make_timestamp("timestamp" * 1000)::DATE AS day, count(*) AS txs,
       CAST(sum(gas_used) AS BIGINT) AS gas_used,
       CAST(sum(CAST(gas_used AS HUGEINT) * effective_gas_price) AS DECIMAL(38, 0)) AS fee_wei
FROM chain_transactions
GROUP BY 1, 2
