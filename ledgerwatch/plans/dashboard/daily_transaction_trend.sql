SELECT timestamp_utc::DATE AS tx_date, count(*) AS tx_count FROM $last_month GROUP BY ALL ORDER BY 1
