SELECT * FROM $refresh_wallet_metrics
