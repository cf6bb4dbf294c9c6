WITH moves AS (
    SELECT * FROM wallet_transactions WHERE amount > 0 AND from_address <> to_address
)
SELECT o.observed_wallet AS wallet, o.token, o.tx_id AS out_tx_id, o.timestamp_utc AS out_time,
    o.amount AS out_amount, i.tx_id AS in_tx_id, i.timestamp_utc AS in_time, i.amount AS in_amount
FROM moves o
JOIN moves i ON i.observed_wallet = o.observed_wallet AND i.token = o.token
    AND i.timestamp_utc < o.timestamp_utc AND i.timestamp_utc >= o.timestamp_utc - INTERVAL 1 HOUR
WHERE o.from_address = o.observed_wallet AND i.to_address = i.observed_wallet
QUALIFY row_number() OVER (PARTITION BY wallet, out_tx_id ORDER BY in_time DESC, in_tx_id DESC) = 1
    AND out_amount <= in_amount AND out_amount * 10 >= in_amount * 9
