WITH logs AS (
    SELECT transaction_hash, log_index, revertingTxHashes
    FROM openedcommitmentstored
    QUALIFY row_number() OVER (PARTITION BY transaction_hash, log_index ORDER BY landed_at) = 1
),
pieces AS (
    SELECT transaction_hash, log_index,
           list_filter(list_transform(string_split(revertingTxHashes, ','),
                                      lambda p: lower(regexp_replace(p, '^\s+|\s+$', '', 'g'))),
                       lambda p: p <> '') AS hashes
    FROM logs
    WHERE revertingTxHashes IS NOT NULL
)
SELECT transaction_hash, log_index, CAST(i AS INTEGER) AS position, hashes[i] AS reverting_hash
FROM pieces, range(1, len(hashes) + 1) AS r(i)
