WITH logs AS (
    SELECT 'unopenedcommitmentstored' AS event_type, transaction_hash, log_index, block_number, "timestamp"
    FROM unopenedcommitmentstored
    QUALIFY row_number() OVER (PARTITION BY transaction_hash, log_index ORDER BY landed_at) = 1
    UNION ALL SELECT 'openedcommitmentstored', transaction_hash, log_index, block_number, "timestamp"
    FROM openedcommitmentstored
    QUALIFY row_number() OVER (PARTITION BY transaction_hash, log_index ORDER BY landed_at) = 1
    UNION ALL SELECT 'commitmentprocessed', transaction_hash, log_index, block_number, "timestamp"
    FROM commitmentprocessed
    QUALIFY row_number() OVER (PARTITION BY transaction_hash, log_index ORDER BY landed_at) = 1
    UNION ALL SELECT 'newl1block', transaction_hash, log_index, block_number, "timestamp"
    FROM newl1block
    QUALIFY row_number() OVER (PARTITION BY transaction_hash, log_index ORDER BY landed_at) = 1
)
SELECT l.event_type, l.transaction_hash, l.log_index, l.block_number, l."timestamp",
       t."from" AS tx_from, t."to" AS tx_to, t.nonce AS tx_nonce, t.gas_used AS tx_gas_used,
       t.effective_gas_price AS tx_effective_gas_price, t.block_hash
FROM logs l LEFT JOIN chain_transactions t ON t.hash = l.transaction_hash
