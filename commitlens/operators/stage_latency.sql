WITH u AS (
    SELECT commitmentIndex, min("timestamp") AS tu,
           arg_min(committer, ("timestamp", committer)) AS committer
    FROM unopenedcommitmentstored GROUP BY 1
),
o AS (SELECT commitmentIndex, min("timestamp") AS t_o FROM openedcommitmentstored GROUP BY 1),
p AS (SELECT commitmentIndex, min("timestamp") AS tp FROM commitmentprocessed GROUP BY 1),
d AS (
    SELECT u.committer, o.t_o - u.tu AS open_delay, p.tp - o.t_o AS process_delay
    FROM u LEFT JOIN o USING (commitmentIndex) LEFT JOIN p USING (commitmentIndex)
)
SELECT committer, count(open_delay) AS opened_commitments,
       CAST(quantile_disc(open_delay, 0.5) AS BIGINT) AS open_p50_ms,
       CAST(quantile_disc(open_delay, 0.9) AS BIGINT) AS open_p90_ms,
       CAST(quantile_disc(process_delay, 0.5) AS BIGINT) AS process_p50_ms,
       CAST(quantile_disc(process_delay, 0.9) AS BIGINT) AS process_p90_ms
FROM d
GROUP BY 1
