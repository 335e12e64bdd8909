WITH copies AS (SELECT hash, block_hash, bool_or(coalesce(removed, false)) AS gone, max(block_number) AS block FROM l1_landings GROUP BY ALL),
h AS (SELECT hash, list(block) FILTER (gone) AS blocks, max(block) FILTER (NOT gone) AS final_block FROM copies GROUP BY hash HAVING bool_or(gone)),
o AS (SELECT transaction_hash, log_index, any_value(commitmentIndex) AS commitmentIndex, any_value(committer) AS committer,
             any_value(blockNumber) AS blockNumber, lower(any_value(txnHash)) AS t FROM openedcommitmentstored GROUP BY ALL),
p AS (SELECT commitmentIndex, bool_or(isSlash) AS slashed FROM commitmentprocessed GROUP BY ALL)
SELECT transaction_hash, log_index, o.commitmentIndex, committer, blockNumber, list_contains(blocks, blockNumber) AS on_time_before, final_block,
       coalesce(final_block = blockNumber, false) AS on_time_after, slashed
FROM o JOIN h ON h.hash = CASE WHEN t LIKE '0x%' THEN t ELSE '0x' || t END LEFT JOIN p USING (commitmentIndex)
