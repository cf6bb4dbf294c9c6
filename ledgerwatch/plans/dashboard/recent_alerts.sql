SELECT rule_name, wallet, metric_value, threshold, status, alert_time
FROM $active_alerts
ORDER BY alert_time DESC, alert_id DESC
LIMIT 10
