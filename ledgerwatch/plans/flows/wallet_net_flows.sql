WITH days AS (
    SELECT observed_wallet, token, timestamp_utc::DATE AS flow_date,
        sum(if(to_address = observed_wallet, amount, 0)) AS inflow,
        sum(if(from_address = observed_wallet, amount, 0)) AS outflow
    FROM wallet_transactions
    WHERE amount IS NOT NULL AND observed_wallet IN (from_address, to_address)
    GROUP BY ALL
)
SELECT *, sum(inflow - outflow) OVER (PARTITION BY observed_wallet, token ORDER BY flow_date)
    AS running_net
FROM days
