SELECT timestamp_utc::DATE AS tx_date, count(*) AS tx_count FROM wallet_transactions GROUP BY ALL
