SELECT observed_wallet AS wallet,
    count(*) FILTER (timestamp_utc >= $now - INTERVAL 1 DAY) AS count_24h,
    count(*) AS count_7d, count(*) / 7 AS daily_mean_7d
FROM wallet_transactions
WHERE timestamp_utc BETWEEN $now - INTERVAL 7 DAY AND $now
GROUP BY ALL
HAVING count_24h > 2 * daily_mean_7d
