WITH o AS (SELECT transaction_hash, log_index, any_value(commitmentIndex) AS commitmentIndex, any_value(committer) AS committer,
                  any_value(timestamp) AS opened_at FROM openedcommitmentstored GROUP BY ALL),
a AS (SELECT timestamp AS since, max({'b': blockNumber, 'w': winner}) AS best FROM newl1block GROUP BY timestamp)
SELECT transaction_hash, log_index, commitmentIndex, committer, best.b AS announced_block, best.w AS winner, opened_at - since AS age_ms
FROM o ASOF LEFT JOIN a ON o.opened_at >= a.since
