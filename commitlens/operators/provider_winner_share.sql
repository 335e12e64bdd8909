SELECT winner, count(DISTINCT blockNumber) AS blocks_won,
       CAST(count(DISTINCT blockNumber) AS DOUBLE) / (SELECT count(DISTINCT blockNumber) FROM newl1block) AS share
FROM newl1block
GROUP BY 1
