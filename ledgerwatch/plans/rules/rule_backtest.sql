SELECT as_of, rule_name, observed_wallet AS wallet,
    sum(if(counts_rows, 1, amount))::DOUBLE AS metric_value, threshold
FROM generate_series(($now)::DATE - 29, ($now)::DATE, INTERVAL 1 DAY) s(as_of)
JOIN wallet_transactions ON timestamp_utc <= as_of
JOIN $measurable_rules ON timestamp_utc >= as_of - period
GROUP BY ALL
HAVING metric_value > threshold
