SELECT observed_wallet AS wallet, rule_name AS rule, sum(if(counts_rows, 1, amount))::DOUBLE AS value,
    threshold, run_time AS "timestamp"
FROM generate_series($now, $now + INTERVAL 30 MINUTE, INTERVAL 15 MINUTE) s(run_time)
JOIN wallet_transactions ON timestamp_utc <= run_time
JOIN $measurable_rules ON timestamp_utc >= run_time - period
GROUP BY ALL
HAVING value > threshold
UNION ALL
SELECT wallet, rule_name, metric_value, threshold, alert_time
FROM alert_log
WHERE status = 'ALERT' AND alert_time BETWEEN $now - INTERVAL 30 MINUTE AND $now + INTERVAL 30 MINUTE
