SELECT tx_id, count(*) AS wallets,
    concat_ws(',',
        if(count(DISTINCT [timestamp_utc]) > 1, 'timestamp_utc', NULL),
        if(count(DISTINCT [from_address]) > 1, 'from_address', NULL),
        if(count(DISTINCT [to_address]) > 1, 'to_address', NULL),
        if(count(DISTINCT [token]) > 1, 'token', NULL),
        if(count(DISTINCT [amount]) > 1, 'amount', NULL)) AS differing_columns
FROM wallet_transactions
GROUP BY tx_id
HAVING differing_columns <> ''
