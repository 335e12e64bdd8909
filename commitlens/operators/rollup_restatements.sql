WITH u AS (
    SELECT commitmentIndex, min(landed_at) AS landed FROM unopenedcommitmentstored GROUP BY commitmentIndex, transaction_hash, log_index
),
o AS (
    SELECT * FROM openedcommitmentstored
    QUALIFY row_number() OVER (PARTITION BY transaction_hash, log_index ORDER BY landed_at) = 1
),
p AS (
    SELECT commitmentIndex, isSlash, min(landed_at) AS landed FROM commitmentprocessed
    GROUP BY commitmentIndex, isSlash, transaction_hash, log_index
),
v AS (
    SELECT CAST(make_timestamp(o."timestamp" * 1000) + INTERVAL 12 HOUR AS DATE) AS day,
           CAST(greatest(u.landed, o.landed_at, p.landed) AS DATE) AS known_on, p.isSlash,
           CAST(o.bid AS DOUBLE) / 1e18 AS bid,
           CAST(o.bid AS DOUBLE) / 1e18 * (o.decayEndTimeStamp - o.dispatchTimestamp)
               / nullif(o.decayEndTimeStamp - o.decayStartTimeStamp, 0) AS decayed
    FROM u JOIN o USING (commitmentIndex) JOIN p USING (commitmentIndex)
    JOIN (SELECT DISTINCT hash FROM l1_transactions) l ON l.hash = '0x' || o.txnHash
),
pairs AS (SELECT day, known_on, count(*) AS n FROM v GROUP BY 1, 2)
SELECT strftime(pairs.day, '%Y-%m-%d') || 'T00:00:00' AS group_by_value, pairs.known_on, any_value(n) AS new_commitments,
       count(*) AS preconf_count, coalesce(sum(bid), 0) AS total_bid, coalesce(sum(decayed), 0) AS total_decayed_bid,
       CAST(count_if(isSlash) AS BIGINT) AS slash_count
FROM pairs JOIN v ON v.day = pairs.day AND v.known_on <= pairs.known_on
GROUP BY pairs.day, pairs.known_on
