-- The count and volume rules that have a period.
SELECT *, to_days(period_days) AS period, rule_name LIKE 'Transaction Count Rule%' AS counts_rows
FROM alert_thresholds
WHERE period_days IS NOT NULL AND regexp_matches(rule_name, '^Transaction (Count|Volume) Rule')
