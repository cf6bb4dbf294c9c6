SELECT wallet, rule_name AS rule, metric_value AS value, threshold, alert_time AS "timestamp"
FROM $active_alerts
WHERE status = 'ALERT'
