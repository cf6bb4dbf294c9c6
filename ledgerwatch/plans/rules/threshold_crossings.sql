WITH instants AS (
    SELECT rule_name, period, threshold, observed_wallet AS wallet, timestamp_utc AS crossed_at,
        coalesce(sum(if(counts_rows, 1, amount)), 0) AS added
    FROM $measurable_rules JOIN wallet_transactions ON period_days >= 0
    GROUP BY ALL
), rolling AS (
    SELECT *, sum(added) OVER (PARTITION BY rule_name, wallet ORDER BY crossed_at
        RANGE BETWEEN period PRECEDING AND CURRENT ROW) AS total
    FROM instants
)
SELECT rule_name, wallet, crossed_at, (total - added)::DOUBLE AS metric_before,
    total::DOUBLE AS metric_after
FROM rolling
WHERE metric_before <= threshold AND metric_after > threshold
