SELECT committer, block_number_l1 - inc_block_number AS delay_blocks, count(*) AS commitments
FROM commitments_view
GROUP BY 1, 2
