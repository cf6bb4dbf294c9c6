SELECT count(*) AS total_transactions FROM wallet_transactions
