SELECT from_address, to_address, token, count(*) AS transfers, sum(amount) AS volume,
    max(timestamp_utc) AS last_tx,
    count(*) FILTER (list_has_all(observers, [from_address, to_address])) AS seen_by_both
FROM $distinct_transfers
WHERE from_address <> to_address
    AND from_address IN (SELECT wallet FROM watched_wallets)
    AND to_address IN (SELECT wallet FROM watched_wallets)
GROUP BY ALL
