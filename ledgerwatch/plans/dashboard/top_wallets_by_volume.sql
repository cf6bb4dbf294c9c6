SELECT observed_wallet, sum(amount) AS volume
FROM $last_month
GROUP BY ALL
ORDER BY volume DESC NULLS FIRST, observed_wallet
LIMIT 5
