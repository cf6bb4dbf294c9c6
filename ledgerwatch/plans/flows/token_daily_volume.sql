WITH days AS (
    SELECT token, timestamp_utc::DATE AS tx_date, count(*) AS transfers,
        count(DISTINCT from_address) AS senders, coalesce(sum(amount), 0) AS volume
    FROM $distinct_transfers GROUP BY ALL
)
SELECT *, sum(volume) OVER (PARTITION BY token ORDER BY tx_date RANGE INTERVAL 6 DAY PRECEDING)
    AS volume_7d
FROM days
