WITH recomputed AS (
    SELECT alert_id, a.metric_value AS logged_value, r.threshold,
        coalesce(sum(if(counts_rows, 1, amount)) FILTER (tx_id IS NOT NULL), 0)::DOUBLE AS metric
    FROM alert_log a
    LEFT JOIN $measurable_rules r USING (rule_name)
    LEFT JOIN wallet_transactions ON observed_wallet = wallet
        AND timestamp_utc >= alert_time - period AND timestamp_utc <= alert_time
    WHERE status = 'ALERT'
    GROUP BY ALL
)
SELECT alert_id, logged_value, if(threshold IS NULL, NULL, metric) AS current_value,
    CASE WHEN threshold IS NULL THEN 'unknown_rule' WHEN metric > threshold THEN 'confirmed'
        ELSE 'withdrawn' END AS outcome
FROM recomputed
