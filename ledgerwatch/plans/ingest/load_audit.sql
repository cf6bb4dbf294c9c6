WITH outcomes AS (
    SELECT p.file_name, p.reason,
        p.reason IS NULL AND t.tx_id IS NULL AND row_number() OVER (
            PARTITION BY p.transaction_id, p.observed_wallet, p.reason
            ORDER BY p.pulled_at, p.record_pos) = 1 AS is_insert
    FROM $parsed_records p
    LEFT JOIN wallet_transactions t
        ON t.tx_id = p.transaction_id AND t.observed_wallet = p.observed_wallet
)
SELECT file_name, readable, count(is_insert) AS record_count,
    count(*) FILTER (reason <> 'amount_overflow') AS parse_rejects,
    count(*) FILTER (reason = 'amount_overflow') AS load_rejects,
    count(*) FILTER (is_insert) AS inserted,
    count(*) FILTER (reason IS NULL AND NOT is_insert) AS updated
FROM $named_pulls LEFT JOIN outcomes USING (file_name)
GROUP BY ALL
