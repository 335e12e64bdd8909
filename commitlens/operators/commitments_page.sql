-- First page of 50, newest target block first, ties by the other columns.
SELECT * FROM (
    SELECT row_number() OVER (
               ORDER BY inc_block_number DESC NULLS FIRST, commitmentIndex, committer, commitmentDigest, bidder,
                        isSlash, commitmentSignature, bid, bidHash, decayStartTimeStamp, decayEndTimeStamp, txnHash,
                        revertingTxHashes, bidSignature, sharedSecretKey, block_number, block_number_l1) AS position,
           count(*) OVER () AS total,
           *
    FROM commitments_view
)
WHERE position <= 50
