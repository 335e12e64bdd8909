WITH b AS (SELECT blockNumber, min(winner) AS winner FROM newl1block GROUP BY 1)
SELECT b.blockNumber, b.winner, count(DISTINCT o.commitmentIndex) AS commitments,
       count(DISTINCT CASE WHEN o.committer = b.winner THEN o.commitmentIndex END) AS by_winner
FROM b LEFT JOIN openedcommitmentstored o ON o.blockNumber = b.blockNumber
GROUP BY 1, 2
