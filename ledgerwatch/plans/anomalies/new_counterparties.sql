SELECT observed_wallet AS wallet, to_address, tx_id AS transaction_id, timestamp_utc, amount
FROM $last_month
QUALIFY row_number() OVER (PARTITION BY observed_wallet, to_address ORDER BY timestamp_utc, tx_id) = 1
    AND row_number() OVER (PARTITION BY observed_wallet ORDER BY timestamp_utc, tx_id) > 1
