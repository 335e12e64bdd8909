SELECT * FROM openedcommitmentstored WHERE block_number >= 0
