SELECT * FROM wallet_transactions WHERE timestamp_utc BETWEEN $now - INTERVAL 30 DAY AND $now
