SELECT file_name, record_pos::INT AS record_pos, transaction_id, timestamp_utc, from_address,
    to_address, token, try_cast(amount AS DECIMAL(38, 18)) AS amount, observed_wallet
FROM $parsed_records
WHERE reason IS NULL OR reason = 'amount_overflow'
