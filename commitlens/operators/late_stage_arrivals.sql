WITH u AS (SELECT commitmentIndex, min(landed_at) AS t FROM unopenedcommitmentstored GROUP BY 1),
o AS (SELECT commitmentIndex, min(landed_at) AS t FROM openedcommitmentstored GROUP BY 1),
p AS (SELECT commitmentIndex, min(landed_at) AS t FROM commitmentprocessed GROUP BY 1),
f AS (
    SELECT commitmentIndex, u.t AS unopened_landed_at, o.t AS opened_landed_at, p.t AS processed_landed_at
    FROM u FULL JOIN o USING (commitmentIndex) FULL JOIN p USING (commitmentIndex)
),
lags AS (
    SELECT *,
           CASE WHEN unopened_landed_at > least(opened_landed_at, processed_landed_at)
                THEN (epoch_us(unopened_landed_at) - epoch_us(least(opened_landed_at, processed_landed_at))) / 1e6 END AS unopened_lag_s,
           CASE WHEN opened_landed_at > processed_landed_at
                THEN (epoch_us(opened_landed_at) - epoch_us(processed_landed_at)) / 1e6 END AS opened_lag_s
    FROM f
)
SELECT * FROM lags WHERE unopened_lag_s IS NOT NULL OR opened_lag_s IS NOT NULL
