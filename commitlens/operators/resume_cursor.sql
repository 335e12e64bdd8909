SELECT 'unopenedcommitmentstored' AS table_name, coalesce(max(block_number) + 1, 0) AS cursor FROM unopenedcommitmentstored
UNION ALL SELECT 'openedcommitmentstored', coalesce(max(block_number) + 1, 0) FROM openedcommitmentstored
UNION ALL SELECT 'commitmentprocessed', coalesce(max(block_number) + 1, 0) FROM commitmentprocessed
UNION ALL SELECT 'newl1block', coalesce(max(block_number) + 1, 0) FROM newl1block
UNION ALL SELECT 'l1_transactions', coalesce(max(block_number) + 1, 0) FROM l1_transactions
