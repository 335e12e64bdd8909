WITH logs AS (
    SELECT transaction_hash, log_index,
           lower(CASE WHEN starts_with(txnHash, '0x') THEN txnHash ELSE '0x' || txnHash END) AS hash, blockNumber
    FROM openedcommitmentstored
    QUALIFY row_number() OVER (PARTITION BY transaction_hash, log_index ORDER BY landed_at) = 1
)
SELECT CASE WHEN c.extra_data IS NULL OR NOT regexp_matches(substr(c.extra_data, 3), '^([0-9a-fA-F]{2})*$') THEN NULL
            ELSE coalesce(
                try(decode(unhex(substr(c.extra_data, 3)))),
                array_to_string(list_transform(regexp_extract_all(substr(c.extra_data, 3), '..'), lambda x: chr(('0x' || x)::INTEGER)), '')
            ) END AS builder_graffiti,
       count(*) AS preconf_logs,
       CAST(count_if(c.block_number = l.blockNumber) AS BIGINT) AS on_time,
       CAST(count_if(c.block_number > l.blockNumber) AS BIGINT) AS late,
       CAST(count_if(c.block_number < l.blockNumber) AS BIGINT) AS early
FROM logs l JOIN l1_chain_txs c ON c.hash = l.hash
GROUP BY 1
