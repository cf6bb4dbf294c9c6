-- Each wallet's metric under each rule, where it has anything to count or sum.
SELECT rule_name, observed_wallet AS wallet, period_days || ' days' AS rule_period,
    sum(if(counts_rows, 1, amount)) AS metric_value, threshold
FROM $measurable_rules
JOIN wallet_transactions ON timestamp_utc BETWEEN $now - period AND $now
GROUP BY ALL
HAVING metric_value IS NOT NULL
