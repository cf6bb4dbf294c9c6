SELECT count(*) AS active_wallets_7d, coalesce(sum(total_tx), 0)::BIGINT AS transactions_7d,
    (SELECT coalesce(sum(volume), 0) FROM $top_wallets_by_volume) AS volume_top5_30d
FROM $wallet_activity_7d
