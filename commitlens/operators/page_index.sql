SELECT inc_block_number, count(*) AS commitments,
       CAST(coalesce(sum(count(*)) OVER (ORDER BY inc_block_number DESC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS rows_before
FROM commitments_view
GROUP BY inc_block_number
