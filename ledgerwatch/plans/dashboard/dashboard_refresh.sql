SELECT 'activity' AS panel, row_number() OVER (ORDER BY total_tx DESC, wallet) AS line_no,
    wallet AS caption, total_tx AS tx_count, total_amount::DOUBLE AS figure
FROM $wallet_activity_7d
UNION ALL
SELECT 'top_volume', row_number() OVER (ORDER BY volume DESC NULLS FIRST, observed_wallet),
    observed_wallet, NULL, volume
FROM $top_wallets_by_volume
UNION ALL
SELECT 'trend', row_number() OVER (ORDER BY tx_date), tx_date::VARCHAR, tx_count, NULL
FROM $daily_transaction_trend
UNION ALL
SELECT 'alerts', row_number() OVER (ORDER BY alert_time DESC, alert_id DESC) AS line_no,
    wallet, NULL, metric_value
FROM $active_alerts QUALIFY line_no <= 10
UNION ALL
SELECT 'kpi', unnest([1, 2, 3]), unnest(['active_wallets_7d', 'transactions_7d', 'volume_top5_30d']),
    NULL, unnest([active_wallets_7d, transactions_7d, volume_top5_30d])
FROM $dashboard_kpis
