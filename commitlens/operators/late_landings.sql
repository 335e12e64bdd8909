WITH rows AS (
    SELECT 'unopenedcommitmentstored' AS event_type, transaction_hash, log_index, block_number, landed_at FROM unopenedcommitmentstored
    UNION ALL SELECT 'openedcommitmentstored', transaction_hash, log_index, block_number, landed_at FROM openedcommitmentstored
    UNION ALL SELECT 'commitmentprocessed', transaction_hash, log_index, block_number, landed_at FROM commitmentprocessed
    UNION ALL SELECT 'newl1block', transaction_hash, log_index, block_number, landed_at FROM newl1block
),
firsts AS (
    SELECT event_type, transaction_hash, log_index, block_number, landed_at AS f FROM rows
    QUALIFY row_number() OVER (PARTITION BY event_type, transaction_hash, log_index ORDER BY landed_at) = 1
),
scored AS (
    SELECT f.*, (SELECT max(r.block_number) FROM rows r WHERE r.event_type = f.event_type AND r.landed_at < f.f) AS max_block_before
    FROM firsts f
)
SELECT event_type, transaction_hash, log_index, block_number, f AS first_landed_at, max_block_before
FROM scored WHERE max_block_before > block_number
