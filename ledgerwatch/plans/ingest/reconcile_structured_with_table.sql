WITH compared AS (
    SELECT s.tx_id AS transaction_id, s.observed_wallet, t.tx_id IS NULL AS missing,
        nullif(concat_ws(',',
            if(s.timestamp_utc IS DISTINCT FROM t.timestamp_utc, 'timestamp_utc', NULL),
            if(s.from_address IS DISTINCT FROM t.from_address, 'from_address', NULL),
            if(s.to_address IS DISTINCT FROM t.to_address, 'to_address', NULL),
            if(s.token IS DISTINCT FROM t.token, 'token', NULL),
            if(s.amount IS DISTINCT FROM t.amount, 'amount', NULL)), '') AS differing
    FROM $latest_structured_rows s
    LEFT JOIN wallet_transactions t ON t.tx_id = s.tx_id AND t.observed_wallet = s.observed_wallet
)
SELECT transaction_id, observed_wallet,
    CASE WHEN missing THEN 'missing' WHEN differing IS NULL THEN 'equal' ELSE 'different' END
        AS outcome,
    if(missing, NULL, differing) AS differing_columns
FROM compared
