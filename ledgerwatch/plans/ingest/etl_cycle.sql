WITH merged AS MATERIALIZED $etl_service
SELECT * FROM (
    WITH wallet_transactions AS (SELECT * FROM merged), outputs AS (
        SELECT wallet, 'breach' AS kind FROM $stream_wallet_rules
        UNION ALL SELECT wallet, 'anomaly' FROM $anomaly_findings
        UNION ALL SELECT wallet, 'logged' FROM $export_alerts
    )
    SELECT m.*, count(*) FILTER (kind = 'breach') AS new_alerts,
        count(*) FILTER (kind = 'anomaly') AS anomalies,
        count(*) FILTER (kind <> 'anomaly') AS exported_alerts
    FROM $refresh_wallet_metrics m LEFT JOIN outputs ON wallet = observed_wallet
    GROUP BY ALL
)
