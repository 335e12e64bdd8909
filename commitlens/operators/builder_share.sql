WITH wanted AS (
    SELECT DISTINCT lower(CASE WHEN starts_with(txnHash, '0x') THEN txnHash ELSE '0x' || txnHash END) AS hash
    FROM openedcommitmentstored
),
g AS (
    SELECT c.hash, c.block_number, w.hash IS NOT NULL AS is_preconf,
           CASE WHEN c.extra_data IS NULL OR NOT regexp_matches(substr(c.extra_data, 3), '^([0-9a-fA-F]{2})*$') THEN NULL
                ELSE coalesce(
                    try(decode(unhex(substr(c.extra_data, 3)))),
                    array_to_string(list_transform(regexp_extract_all(substr(c.extra_data, 3), '..'), lambda x: chr(('0x' || x)::INTEGER)), '')
                ) END AS builder_graffiti
    FROM l1_chain_txs c LEFT JOIN wanted w ON c.hash = w.hash
)
SELECT builder_graffiti, count(DISTINCT block_number) AS blocks, count(*) AS txs,
       CAST(count_if(is_preconf) AS BIGINT) AS preconf_txs
FROM g
GROUP BY 1
