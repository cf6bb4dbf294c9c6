SELECT observed_wallet, count(*) AS total_tx, count(DISTINCT token) AS unique_tokens,
    max(timestamp_utc) AS last_tx, sum(amount) AS total_amount
FROM wallet_transactions GROUP BY ALL
