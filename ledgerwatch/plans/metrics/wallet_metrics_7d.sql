SELECT observed_wallet, count(*) AS tx_count_7d, sum(amount) AS vol_7d, avg(amount) AS avg_amount_7d,
    count(DISTINCT token) AS unique_tokens_7d, max(amount) AS max_tx_amount_7d,
    date_diff('day', max(timestamp_utc), $now) AS inactive_days,
    (count(*) FILTER (upper(token) = 'USDT') * 2000000 + count(*)) // (2 * count(*)) / 1e6
        AS main_token_ratio,
    $now AS last_refresh
FROM wallet_transactions
WHERE timestamp_utc BETWEEN $now - INTERVAL 7 DAY AND $now
GROUP BY observed_wallet
