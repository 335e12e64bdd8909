WITH found AS (
    SELECT 'unopenedcommitmentstored' AS table_name, 'commitmentIndex' AS column_name, commitmentIndex AS v FROM unopenedcommitmentstored
    UNION ALL SELECT 'unopenedcommitmentstored' AS table_name, 'commitmentDigest' AS column_name, commitmentDigest AS v FROM unopenedcommitmentstored
    UNION ALL SELECT 'unopenedcommitmentstored' AS table_name, 'transaction_hash' AS column_name, transaction_hash AS v FROM unopenedcommitmentstored
    UNION ALL SELECT 'openedcommitmentstored' AS table_name, 'commitmentIndex' AS column_name, commitmentIndex AS v FROM openedcommitmentstored
    UNION ALL SELECT 'openedcommitmentstored' AS table_name, 'bidHash' AS column_name, bidHash AS v FROM openedcommitmentstored
    UNION ALL SELECT 'openedcommitmentstored' AS table_name, 'txnHash' AS column_name, txnHash AS v FROM openedcommitmentstored
    UNION ALL SELECT 'openedcommitmentstored' AS table_name, 'transaction_hash' AS column_name, transaction_hash AS v FROM openedcommitmentstored
    UNION ALL SELECT 'commitmentprocessed' AS table_name, 'commitmentIndex' AS column_name, commitmentIndex AS v FROM commitmentprocessed
    UNION ALL SELECT 'commitmentprocessed' AS table_name, 'transaction_hash' AS column_name, transaction_hash AS v FROM commitmentprocessed
    UNION ALL SELECT 'newl1block' AS table_name, 'transaction_hash' AS column_name, transaction_hash AS v FROM newl1block
    UNION ALL SELECT 'l1_transactions' AS table_name, 'hash' AS column_name, hash AS v FROM l1_transactions
    UNION ALL SELECT 'l1_transactions' AS table_name, 'block_hash' AS column_name, block_hash AS v FROM l1_transactions
    UNION ALL SELECT 'chain_transactions' AS table_name, 'hash' AS column_name, hash AS v FROM chain_transactions
    UNION ALL SELECT 'chain_transactions' AS table_name, 'block_hash' AS column_name, block_hash AS v FROM chain_transactions
    UNION ALL SELECT 'openedcommitmentstored', 'revertingTxHashes', v FROM (SELECT n, unnest(list_distinct(list_transform(string_split(r, ','), lambda x: lower(trim(x))))) AS v FROM (SELECT row_number() OVER () AS n, revertingTxHashes AS r FROM openedcommitmentstored))
), formed AS (SELECT table_name, column_name, lower(trim(v)) AS v FROM found WHERE v IS NOT NULL)
SELECT CASE WHEN v LIKE '0x%' THEN v ELSE '0x' || v END AS hash_value, table_name, column_name, count(*) AS row_count
FROM formed WHERE v NOT IN ('', '0x') GROUP BY ALL
