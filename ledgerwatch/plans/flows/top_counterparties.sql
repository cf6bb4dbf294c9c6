WITH pairs AS (
    SELECT observed_wallet,
        CASE observed_wallet WHEN from_address THEN to_address WHEN to_address THEN from_address END
            AS counterparty,
        count(*) AS tx_count, coalesce(sum(amount), 0) AS volume
    FROM $last_month WHERE counterparty <> observed_wallet GROUP BY ALL
)
SELECT observed_wallet,
    (row_number() OVER (PARTITION BY observed_wallet ORDER BY volume DESC, counterparty))::INT
        AS volume_rank,
    counterparty, tx_count, volume,
    tx_count / sum(tx_count) OVER (PARTITION BY observed_wallet) AS tx_share
FROM pairs QUALIFY volume_rank <= 5
