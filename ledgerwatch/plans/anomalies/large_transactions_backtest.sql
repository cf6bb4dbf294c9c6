WITH limits AS (
    SELECT observed_wallet, judged::DATE AS judged_day, count(amount) AS baseline_count,
        median(amount::DOUBLE) + 3 * stddev_samp(amount::DOUBLE) AS amount_limit
    FROM generate_series(($now)::DATE - 6, ($now)::DATE, INTERVAL 1 DAY) s(judged)
    JOIN wallet_transactions ON timestamp_utc >= judged - INTERVAL 30 DAY AND timestamp_utc < judged
    GROUP BY ALL
)
SELECT observed_wallet AS wallet, tx_id AS transaction_id, amount, baseline_count, amount_limit
FROM wallet_transactions JOIN limits USING (observed_wallet)
WHERE timestamp_utc::DATE = judged_day AND amount - amount_limit > 1e-9 * abs(amount_limit)
