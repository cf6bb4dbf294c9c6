SELECT observed_wallet, count(*) AS total_tx, count(DISTINCT token) AS unique_tokens,
    max(timestamp_utc) AS last_tx, sum(amount) AS total_amount, snapshot_ts
FROM generate_series($now - INTERVAL 2 HOUR, $now, INTERVAL 1 HOUR) s(snapshot_ts)
JOIN wallet_transactions ON timestamp_utc <= snapshot_ts
GROUP BY ALL
