WITH RECURSIVE judged AS (
    SELECT observed_wallet AS wallet, tx_id AS transaction_id, amount, 0 AS flagged_round,
        NULL::DOUBLE AS amount_limit
    FROM $last_month
    UNION ALL
    SELECT wallet, transaction_id, amount, flagged_round + 1,
        median(amount::DOUBLE) OVER (PARTITION BY wallet)
            + 3 * stddev_samp(amount::DOUBLE) OVER (PARTITION BY wallet)
    FROM judged
    WHERE flagged_round < 5 AND (amount - amount_limit > 1e-9 * abs(amount_limit)) IS NOT TRUE
)
SELECT * FROM judged WHERE amount - amount_limit > 1e-9 * abs(amount_limit)
