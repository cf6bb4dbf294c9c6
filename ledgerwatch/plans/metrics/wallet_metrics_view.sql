SELECT *, date_diff('minute', last_tx, $now) AS minutes_since_last_tx FROM $refresh_wallet_metrics
