-- The last structured record of each key that fits the table, as a table row.
SELECT transaction_id AS tx_id, timestamp_utc, nullif(from_address, '') AS from_address,
    nullif(to_address, '') AS to_address, nullif(token, '') AS token,
    CASE
        WHEN try_cast(s.amount AS DOUBLE) = 0 THEN NULL
        WHEN abs(try_cast(s.amount AS DOUBLE)) < 1e-9 THEN 0
        ELSE try_cast(s.amount AS DECIMAL(38, 8))
    END AS amount,
    observed_wallet
FROM structured_records s
WHERE try_cast(s.amount AS DECIMAL(38, 8)) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id, observed_wallet ORDER BY pulled_at DESC, record_pos DESC) = 1
