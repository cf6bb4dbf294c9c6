SELECT * REPLACE (metric_value::BIGINT AS metric_value)
FROM $current_rule_metrics
WHERE rule_name LIKE 'Transaction Count Rule%' AND metric_value > threshold
