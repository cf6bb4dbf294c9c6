SELECT to_address, count(*) AS approx_count, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM wallet_transactions WHERE to_address IS NOT NULL
GROUP BY to_address
QUALIFY approx_count * 1000 >= total_rows
