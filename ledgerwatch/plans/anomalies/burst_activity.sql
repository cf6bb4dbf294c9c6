WITH days AS (
    SELECT observed_wallet AS wallet, timestamp_utc::DATE AS burst_date, count(*) AS tx_count
    FROM $last_month GROUP BY ALL
)
SELECT *, avg(tx_count) OVER w AS mean_count
FROM days
WINDOW w AS (PARTITION BY wallet ORDER BY burst_date ROWS 6 PRECEDING)
QUALIFY count(*) OVER w = 7 AND tx_count > 2 * mean_count
    AND burst_date = max(burst_date) OVER (PARTITION BY wallet)
