SELECT rule_name, wallet, metric_value::DOUBLE AS metric_value, threshold
FROM $current_rule_metrics
WHERE metric_value > threshold
