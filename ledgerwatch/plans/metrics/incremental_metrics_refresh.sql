SELECT observed_wallet, count(*) AS total_tx, count(DISTINCT token) AS unique_tokens,
    max(timestamp_utc) AS last_tx, sum(amount) AS total_amount,
    observed_wallet IN (SELECT observed_wallet FROM $latest_structured_rows) AS refreshed
FROM $upsert_transactions GROUP BY observed_wallet
