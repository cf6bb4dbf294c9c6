WITH pulls AS (
    SELECT observed_wallet, pulled_at, min(timestamp_utc) AS earliest, max(timestamp_utc) AS latest,
        list(transaction_id) AS ids
    FROM structured_records GROUP BY ALL
)
SELECT observed_wallet, pulled_at, lag(pulled_at) OVER w AS previous_pulled_at,
    lag(latest) OVER w AS gap_start, earliest AS gap_end
FROM pulls
WINDOW w AS (PARTITION BY observed_wallet ORDER BY pulled_at)
QUALIFY gap_end > gap_start AND NOT list_has_any(ids, lag(ids) OVER w)
