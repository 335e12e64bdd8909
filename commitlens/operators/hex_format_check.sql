-- Per table and hex column: non-null values and values not of the expected form.
WITH forms(column_name, pattern) AS (VALUES
    ('commitmentIndex', '^0x[0-9a-f]{64}$'), ('commitmentDigest', '^0x[0-9a-f]{64}$'),
    ('bidHash', '^0x[0-9a-f]{64}$'), ('sharedSecretKey', '^0x[0-9a-f]{64}$'),
    ('transaction_hash', '^0x[0-9a-f]{64}$'), ('hash', '^0x[0-9a-f]{64}$'), ('block_hash', '^0x[0-9a-f]{64}$'),
    ('parent_beacon_block_root', '^0x[0-9a-f]{64}$'), ('committer', '^0x[0-9a-f]{40}$'),
    ('bidder', '^0x[0-9a-f]{40}$'), ('winner', '^0x[0-9a-f]{40}$'), ('to', '^0x[0-9a-f]{40}$'),
    ('from', '^0x[0-9a-f]{40}$'), ('commitmentSignature', '^0x[0-9a-f]{130}$'),
    ('bidSignature', '^0x[0-9a-f]{130}$'), ('txnHash', '^[0-9a-f]{64}$'),
    ('extra_data', '^0x([0-9a-fA-F]{2}){0,32}$')
),
cells AS (
    SELECT 'unopenedcommitmentstored' AS table_name, 'commitmentIndex' AS column_name, "commitmentIndex" AS v FROM unopenedcommitmentstored
    UNION ALL
    SELECT 'unopenedcommitmentstored' AS table_name, 'committer' AS column_name, "committer" AS v FROM unopenedcommitmentstored
    UNION ALL
    SELECT 'unopenedcommitmentstored' AS table_name, 'commitmentDigest' AS column_name, "commitmentDigest" AS v FROM unopenedcommitmentstored
    UNION ALL
    SELECT 'unopenedcommitmentstored' AS table_name, 'commitmentSignature' AS column_name, "commitmentSignature" AS v FROM unopenedcommitmentstored
    UNION ALL
    SELECT 'unopenedcommitmentstored' AS table_name, 'transaction_hash' AS column_name, "transaction_hash" AS v FROM unopenedcommitmentstored
    UNION ALL
    SELECT 'openedcommitmentstored' AS table_name, 'commitmentIndex' AS column_name, "commitmentIndex" AS v FROM openedcommitmentstored
    UNION ALL
    SELECT 'openedcommitmentstored' AS table_name, 'bidder' AS column_name, "bidder" AS v FROM openedcommitmentstored
    UNION ALL
    SELECT 'openedcommitmentstored' AS table_name, 'committer' AS column_name, "committer" AS v FROM openedcommitmentstored
    UNION ALL
    SELECT 'openedcommitmentstored' AS table_name, 'bidHash' AS column_name, "bidHash" AS v FROM openedcommitmentstored
    UNION ALL
    SELECT 'openedcommitmentstored' AS table_name, 'txnHash' AS column_name, "txnHash" AS v FROM openedcommitmentstored
    UNION ALL
    SELECT 'openedcommitmentstored' AS table_name, 'commitmentSignature' AS column_name, "commitmentSignature" AS v FROM openedcommitmentstored
    UNION ALL
    SELECT 'openedcommitmentstored' AS table_name, 'bidSignature' AS column_name, "bidSignature" AS v FROM openedcommitmentstored
    UNION ALL
    SELECT 'openedcommitmentstored' AS table_name, 'sharedSecretKey' AS column_name, "sharedSecretKey" AS v FROM openedcommitmentstored
    UNION ALL
    SELECT 'openedcommitmentstored' AS table_name, 'transaction_hash' AS column_name, "transaction_hash" AS v FROM openedcommitmentstored
    UNION ALL
    SELECT 'commitmentprocessed' AS table_name, 'commitmentIndex' AS column_name, "commitmentIndex" AS v FROM commitmentprocessed
    UNION ALL
    SELECT 'commitmentprocessed' AS table_name, 'transaction_hash' AS column_name, "transaction_hash" AS v FROM commitmentprocessed
    UNION ALL
    SELECT 'newl1block' AS table_name, 'winner' AS column_name, "winner" AS v FROM newl1block
    UNION ALL
    SELECT 'newl1block' AS table_name, 'transaction_hash' AS column_name, "transaction_hash" AS v FROM newl1block
    UNION ALL
    SELECT 'l1_chain_txs' AS table_name, 'hash' AS column_name, "hash" AS v FROM l1_chain_txs
    UNION ALL
    SELECT 'l1_chain_txs' AS table_name, 'extra_data' AS column_name, "extra_data" AS v FROM l1_chain_txs
    UNION ALL
    SELECT 'l1_chain_txs' AS table_name, 'to' AS column_name, "to" AS v FROM l1_chain_txs
    UNION ALL
    SELECT 'l1_chain_txs' AS table_name, 'from' AS column_name, "from" AS v FROM l1_chain_txs
    UNION ALL
    SELECT 'l1_chain_txs' AS table_name, 'block_hash' AS column_name, "block_hash" AS v FROM l1_chain_txs
    UNION ALL
    SELECT 'l1_chain_txs' AS table_name, 'parent_beacon_block_root' AS column_name, "parent_beacon_block_root" AS v FROM l1_chain_txs
    UNION ALL
    SELECT 'l1_transactions' AS table_name, 'hash' AS column_name, "hash" AS v FROM l1_transactions
    UNION ALL
    SELECT 'l1_transactions' AS table_name, 'extra_data' AS column_name, "extra_data" AS v FROM l1_transactions
    UNION ALL
    SELECT 'l1_transactions' AS table_name, 'to' AS column_name, "to" AS v FROM l1_transactions
    UNION ALL
    SELECT 'l1_transactions' AS table_name, 'from' AS column_name, "from" AS v FROM l1_transactions
    UNION ALL
    SELECT 'l1_transactions' AS table_name, 'block_hash' AS column_name, "block_hash" AS v FROM l1_transactions
    UNION ALL
    SELECT 'l1_transactions' AS table_name, 'parent_beacon_block_root' AS column_name, "parent_beacon_block_root" AS v FROM l1_transactions
    UNION ALL
    SELECT 'chain_transactions' AS table_name, 'hash' AS column_name, "hash" AS v FROM chain_transactions
    UNION ALL
    SELECT 'chain_transactions' AS table_name, 'block_hash' AS column_name, "block_hash" AS v FROM chain_transactions
    UNION ALL
    SELECT 'chain_transactions' AS table_name, 'from' AS column_name, "from" AS v FROM chain_transactions
    UNION ALL
    SELECT 'chain_transactions' AS table_name, 'to' AS column_name, "to" AS v FROM chain_transactions
)
SELECT c.table_name, c.column_name, count(c.v) AS checked,
       CAST(count_if(c.v IS NOT NULL AND NOT regexp_matches(c.v, f.pattern)) AS BIGINT) AS bad_count
FROM cells c JOIN forms f USING (column_name)
GROUP BY 1, 2
