SELECT observed_wallet, pulled_at, count(*) AS record_count
FROM $pulled_records
WHERE observed_wallet IN (SELECT wallet FROM watched_wallets)
GROUP BY ALL
