WITH pr AS (
    SELECT commitmentIndex, bool_or(isSlash) AS slashed,
           CAST(date_trunc('week', make_timestamp(min("timestamp") * 1000)) AS DATE) AS week_start
    FROM commitmentprocessed WHERE commitmentIndex IN (SELECT commitmentIndex FROM openedcommitmentstored)
    GROUP BY 1
),
weekly AS (
    SELECT committer, week_start, count(*) AS processed, CAST(count_if(slashed) AS BIGINT) AS slashed,
           CAST(count_if(slashed) AS DOUBLE) / count(*) AS slash_rate
    FROM (SELECT DISTINCT committer, commitmentIndex FROM unopenedcommitmentstored) JOIN pr USING (commitmentIndex)
    GROUP BY 1, 2
)
SELECT w.*, w.slash_rate - b.slash_rate AS slash_rate_change
FROM weekly w LEFT JOIN weekly b ON b.committer = w.committer AND b.week_start = w.week_start - 7
