SELECT (SELECT coalesce(max(alert_id), 0) FROM alert_log)
        + row_number() OVER (ORDER BY rule_name, wallet) AS alert_id,
    rule_name, wallet, rule_period, metric_value::DOUBLE AS metric_value, threshold,
    'ALERT' AS status, $now AS alert_time
FROM $current_rule_metrics
WHERE metric_value > threshold
