WITH allc AS (
    SELECT commitmentIndex FROM unopenedcommitmentstored UNION SELECT commitmentIndex FROM openedcommitmentstored
    UNION SELECT commitmentIndex FROM commitmentprocessed
),
f AS (
    SELECT a.commitmentIndex,
           a.commitmentIndex IN (SELECT commitmentIndex FROM unopenedcommitmentstored) AS has_unopened,
           a.commitmentIndex IN (SELECT commitmentIndex FROM openedcommitmentstored) AS has_opened,
           a.commitmentIndex IN (SELECT commitmentIndex FROM commitmentprocessed) AS has_processed
    FROM allc a
)
SELECT * FROM f WHERE NOT (has_unopened AND has_opened AND has_processed)
