SELECT * FROM query_log
WHERE start_time > $now - INTERVAL 2 HOUR AND start_time <= $now
    AND query_text ILIKE '%REFRESH_WALLET_METRICS%'
ORDER BY start_time DESC, query_id
LIMIT 10
