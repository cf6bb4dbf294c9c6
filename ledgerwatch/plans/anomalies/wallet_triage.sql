WITH signals AS (
    SELECT wallet, anomaly_type AS kind FROM $anomaly_findings
    UNION ALL SELECT wallet, 'breach' FROM $stream_wallet_rules
), wallets AS (
    SELECT wallet, count(*) FILTER (kind = 'breach') AS breached_rules,
        bool_or(kind = 'burst_activity') AS has_burst,
        count(*) FILTER (kind = 'large_transaction') AS large_count,
        count(*) FILTER (kind = 'new_counterparty') AS new_counterparty_count
    FROM signals SEMI JOIN watched_wallets USING (wallet)
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY breached_rules DESC, has_burst DESC, large_count DESC,
    new_counterparty_count DESC, wallet) AS review_rank
FROM wallets
