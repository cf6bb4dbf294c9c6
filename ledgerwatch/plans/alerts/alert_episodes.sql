WITH marked AS (
    SELECT *, alert_time - INTERVAL 1 HOUR
        > lag(alert_time) OVER (PARTITION BY wallet, rule_name ORDER BY alert_time) AS starts_anew
    FROM alert_log WHERE status = 'ALERT'
), numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY wallet, rule_name ORDER BY alert_time)
        AS episode
    FROM marked
)
SELECT wallet, rule_name, min(alert_time) AS first_alert, max(alert_time) AS last_alert,
    count(*) AS alert_count, max(metric_value) AS peak_value
FROM numbered GROUP BY wallet, rule_name, episode
