SELECT wallet, date_trunc('hour', alert_time) AS hour_start, count(*) AS alert_count,
    string_agg(DISTINCT rule_name, '|' ORDER BY rule_name) AS rule_names,
    min(alert_time) AS first_alert, max(alert_time) AS last_alert
FROM alert_log WHERE status = 'ALERT' GROUP BY ALL
