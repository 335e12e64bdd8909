SELECT * FROM (
    SELECT 'unopenedcommitmentstored' AS event_type, transaction_hash, log_index, count(*) AS copies, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at FROM unopenedcommitmentstored GROUP BY 2, 3
    UNION ALL SELECT 'openedcommitmentstored', transaction_hash, log_index, count(*), min(landed_at), max(landed_at) FROM openedcommitmentstored GROUP BY 2, 3
    UNION ALL SELECT 'commitmentprocessed', transaction_hash, log_index, count(*), min(landed_at), max(landed_at) FROM commitmentprocessed GROUP BY 2, 3
    UNION ALL SELECT 'newl1block', transaction_hash, log_index, count(*), min(landed_at), max(landed_at) FROM newl1block GROUP BY 2, 3
) WHERE copies > 1
