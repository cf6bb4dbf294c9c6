SELECT transaction_id AS tx_id, timestamp_utc, nullif(from_address, '') AS from_address,
    to_address, token, if(amount::DOUBLE = 0, NULL, try_cast(amount AS DECIMAL(38, 8))) AS amount,
    observed_wallet
FROM $latest_pulled_records
WHERE observed_wallet IN (SELECT wallet FROM watched_wallets)
