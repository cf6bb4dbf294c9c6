WITH limits AS (
    SELECT observed_wallet, median(amount::DOUBLE) + 3 * stddev_samp(amount::DOUBLE) AS amount_limit
    FROM wallet_transactions
    WHERE timestamp_utc BETWEEN $now - INTERVAL 37 DAY AND $now - INTERVAL 7 DAY
    GROUP BY ALL
)
SELECT observed_wallet AS wallet, tx_id AS transaction_id, timestamp_utc, amount, amount_limit
FROM wallet_transactions JOIN limits USING (observed_wallet)
WHERE timestamp_utc > $now - INTERVAL 7 DAY AND amount - amount_limit > 1e-9 * abs(amount_limit)
