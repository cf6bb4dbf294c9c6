WITH grid AS (
    SELECT rule_name, threshold, unnest((SELECT list(DISTINCT wallet) FROM watched_wallets)) AS wallet
    FROM $measurable_rules
    WHERE threshold IS NOT NULL
)
SELECT rule_name, wallet, coalesce(m.metric_value, 0)::DOUBLE AS metric_value, grid.threshold,
    if(coalesce(m.metric_value, 0) > grid.threshold, 'ALERT', 'OK') AS status
FROM grid LEFT JOIN $current_rule_metrics m USING (rule_name, wallet)
WHERE wallet IS NOT NULL
