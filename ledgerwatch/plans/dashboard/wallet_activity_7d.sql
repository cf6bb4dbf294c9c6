SELECT observed_wallet AS wallet, count(*) AS total_tx, sum(amount) AS total_amount
FROM wallet_transactions
WHERE timestamp_utc BETWEEN $now - INTERVAL 7 DAY AND $now
GROUP BY ALL
ORDER BY total_tx DESC, wallet
