SELECT wallet, max(timestamp_utc) AS last_tx, date_diff('day', last_tx, $now) AS inactive_days
FROM watched_wallets
LEFT JOIN wallet_transactions ON observed_wallet = wallet AND timestamp_utc <= $now
WHERE wallet IS NOT NULL
GROUP BY wallet
HAVING last_tx IS NULL OR last_tx < $now - INTERVAL 7 DAY
