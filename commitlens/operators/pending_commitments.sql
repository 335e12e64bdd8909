SELECT commitmentIndex, txnHash, blockNumber FROM openedcommitmentstored
WHERE blockNumber > (SELECT coalesce(max(block_number) + 1, 0) FROM l1_transactions)
