WITH first_unopened AS (
    SELECT commitmentIndex, make_timestamp(min("timestamp") * 1000)::DATE AS day
    FROM unopenedcommitmentstored GROUP BY 1
),
op AS (SELECT DISTINCT commitmentIndex FROM openedcommitmentstored),
pr AS (SELECT commitmentIndex, bool_or(isSlash) AS slashed FROM commitmentprocessed GROUP BY 1),
inview AS (SELECT DISTINCT commitmentIndex FROM commitments_view)
SELECT f.day,
       count(*) AS unopened,
       CAST(count_if(op.commitmentIndex IS NOT NULL) AS BIGINT) AS opened,
       CAST(count_if(op.commitmentIndex IS NOT NULL AND pr.commitmentIndex IS NOT NULL) AS BIGINT) AS processed,
       CAST(count_if(op.commitmentIndex IS NOT NULL AND pr.slashed) AS BIGINT) AS slashed,
       CAST(count_if(inview.commitmentIndex IS NOT NULL) AS BIGINT) AS in_view
FROM first_unopened f
LEFT JOIN op USING (commitmentIndex)
LEFT JOIN pr USING (commitmentIndex)
LEFT JOIN inview USING (commitmentIndex)
GROUP BY 1
