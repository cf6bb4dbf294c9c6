-- Each transfer once, by its row with the smallest wallet, with all wallets that store it.
SELECT *, list(observed_wallet) OVER (PARTITION BY tx_id) AS observers
FROM wallet_transactions
QUALIFY observed_wallet = min(observed_wallet) OVER (PARTITION BY tx_id)
