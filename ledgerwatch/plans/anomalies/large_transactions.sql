SELECT observed_wallet AS wallet, tx_id AS transaction_id, amount,
    median(amount::DOUBLE) OVER w AS median_amount,
    stddev_samp(amount::DOUBLE) OVER w AS stddev_amount,
    median_amount + 3 * stddev_amount AS amount_limit
FROM $last_month
WINDOW w AS (PARTITION BY observed_wallet)
QUALIFY amount - amount_limit > 1e-9 * abs(amount_limit)
