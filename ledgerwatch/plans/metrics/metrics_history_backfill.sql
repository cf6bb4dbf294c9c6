SELECT observed_wallet, count(*) AS total_tx, count(DISTINCT token) AS unique_tokens,
    max(timestamp_utc) AS last_tx, sum(amount) AS total_amount,
    count(*) FILTER (timestamp_utc > snapshot_ts - INTERVAL 1 DAY) AS new_tx, snapshot_ts
FROM generate_series(($now)::DATE - 29, ($now)::DATE, INTERVAL 1 DAY) s(snapshot_ts)
JOIN wallet_transactions ON timestamp_utc <= snapshot_ts
GROUP BY ALL
