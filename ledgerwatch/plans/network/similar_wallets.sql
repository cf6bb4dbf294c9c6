WITH parties AS (
    SELECT DISTINCT observed_wallet AS wallet, unnest([from_address, to_address]) AS counterparty
    FROM wallet_transactions
), links AS (
    SELECT *, count(*) OVER (PARTITION BY wallet) AS size
    FROM parties WHERE counterparty <> wallet QUALIFY size >= 5
)
SELECT a.wallet AS wallet_a, b.wallet AS wallet_b, count(*) AS shared_count,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM links a JOIN links b ON a.counterparty = b.counterparty AND a.wallet < b.wallet
GROUP BY a.wallet, b.wallet, a.size, b.size
HAVING similarity >= 0.5
