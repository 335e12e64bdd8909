SELECT extra_data,
       CASE WHEN NOT regexp_matches(substr(extra_data, 3), '^([0-9a-fA-F]{2})*$') THEN NULL
            ELSE coalesce(
                try(decode(unhex(substr(extra_data, 3)))),
                array_to_string(list_transform(regexp_extract_all(substr(extra_data, 3), '..'), lambda x: chr(('0x' || x)::INTEGER)), '')
            ) END AS builder_graffiti
FROM (SELECT DISTINCT extra_data FROM l1_chain_txs WHERE extra_data IS NOT NULL)
