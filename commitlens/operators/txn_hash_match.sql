WITH t AS (
    SELECT txnHash, count(DISTINCT commitmentIndex) AS commitments,
           '0x' || txnHash AS prefixed,
           CASE WHEN starts_with(txnHash, '0x') THEN txnHash ELSE '0x' || txnHash END AS normalized
    FROM openedcommitmentstored GROUP BY txnHash
)
SELECT txnHash, prefixed, normalized, lower(normalized) AS lowered,
       prefixed IN (SELECT hash FROM l1_chain_txs) AS in_chain_prefixed,
       normalized IN (SELECT hash FROM l1_chain_txs) AS in_chain_normalized,
       lower(normalized) IN (SELECT hash FROM l1_chain_txs) AS in_chain_lowered,
       commitments
FROM t
