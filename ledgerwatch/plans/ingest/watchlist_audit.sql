WITH observed AS (SELECT DISTINCT observed_wallet FROM wallet_transactions),
listed AS (SELECT * FROM watched_wallets WHERE wallet IS NOT NULL)
SELECT wallet, if(min(observed_wallet) IS NULL, 'never_observed', 'misspelled') AS problem,
    min(observed_wallet) AS suggestion
FROM listed LEFT JOIN observed ON lower(trim(wallet)) = lower(trim(observed_wallet))
WHERE wallet NOT IN (FROM observed)
GROUP BY wallet
UNION ALL
SELECT observed_wallet, 'not_listed', NULL FROM observed ANTI JOIN listed ON wallet = observed_wallet
UNION ALL
SELECT wallet, 'repeated', NULL FROM listed GROUP BY wallet HAVING count(*) > 1
UNION ALL
SELECT wallet, 'conflicting_kinds', NULL FROM listed GROUP BY wallet
HAVING count(DISTINCT wallet_kind) > 1
