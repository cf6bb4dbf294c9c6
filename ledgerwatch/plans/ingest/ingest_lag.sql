WITH sightings AS (
    SELECT pulled_at::DATE AS pull_date,
        if(row_number() OVER (
                PARTITION BY transaction_id, observed_wallet ORDER BY pulled_at, record_pos) = 1,
            (epoch_us(pulled_at) - epoch_us(timestamp_utc)) / 1e6, NULL) AS lag
    FROM structured_records
), days AS (
    SELECT pull_date, count(*) AS record_count, count(lag) AS n, count(*) FILTER (lag > 600) AS late,
        list(lag ORDER BY lag) AS lags
    FROM sightings GROUP BY ALL
)
SELECT pull_date, record_count, n AS first_sightings, late AS late_sightings,
    lags[(50 * n + 99) // 100] AS lag_p50, lags[(95 * n + 99) // 100] AS lag_p95, lags[n] AS lag_max
FROM days
