SELECT block_number, count(*) AS variants FROM (
    SELECT DISTINCT block_number, extra_data, block_hash, "timestamp", base_fee_per_gas, gas_used_block, parent_beacon_block_root
    FROM (SELECT * FROM l1_chain_txs UNION ALL SELECT * FROM l1_transactions)
)
GROUP BY 1
HAVING count(*) > 1
