SELECT CASE WHEN decay_multiplier IS NULL THEN 'null'
            WHEN decay_multiplier < 0 THEN '<0'
            WHEN decay_multiplier < 0.25 THEN '[0,0.25)'
            WHEN decay_multiplier < 0.5 THEN '[0.25,0.5)'
            WHEN decay_multiplier < 0.75 THEN '[0.5,0.75)'
            WHEN decay_multiplier <= 1 THEN '[0.75,1]'
            ELSE '>1' END AS bucket,
       count(*) AS commitments, coalesce(sum(bid_eth), 0) AS total_bid_eth
FROM commitments_view
GROUP BY 1
