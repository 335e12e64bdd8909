-- One row per log: its earliest landed copy.
SELECT * FROM openedcommitmentstored
QUALIFY row_number() OVER (PARTITION BY transaction_hash, log_index ORDER BY landed_at) = 1
