SELECT * FROM $current_rule_metrics
WHERE rule_name LIKE 'Transaction Volume Rule%' AND metric_value > threshold
