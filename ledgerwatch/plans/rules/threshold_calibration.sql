WITH spread AS (
    SELECT rule_name, r.threshold, count(metric_value) AS wallets,
        count(*) FILTER (metric_value > r.threshold) AS breaching,
        list(metric_value::DOUBLE ORDER BY metric_value) AS sorted
    FROM $measurable_rules r LEFT JOIN $current_rule_metrics USING (rule_name)
    GROUP BY ALL
)
SELECT * EXCLUDE (sorted), sorted[(50 * wallets + 99) // 100] AS p50,
    sorted[(90 * wallets + 99) // 100] AS p90, sorted[(99 * wallets + 99) // 100] AS p99,
    sorted[wallets] AS max_value
FROM spread
