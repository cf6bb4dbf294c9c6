WITH latest AS (
    SELECT * FROM $active_alerts WHERE status = 'ALERT'
    QUALIFY row_number() OVER (PARTITION BY wallet, rule_name ORDER BY alert_time DESC, alert_id DESC) = 1
)
SELECT alert_id, wallet, rule_name,
    (row_number() OVER (PARTITION BY alert_id ORDER BY amount DESC, tx_id))::INT AS amount_rank,
    tx_id, timestamp_utc, token, amount
FROM latest
JOIN alert_thresholds USING (rule_name)
JOIN wallet_transactions ON observed_wallet = wallet AND amount IS NOT NULL
    AND timestamp_utc BETWEEN alert_time - to_days(period_days) AND alert_time
QUALIFY amount_rank <= 3
