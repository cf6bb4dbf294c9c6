WITH RECURSIVE arrivals AS (
    SELECT wallet AS address, $now - INTERVAL 7 DAY AS arrived, true AS is_seed
    FROM $active_alerts WHERE status = 'ALERT' AND rule_name LIKE 'Transaction Volume Rule%'
    UNION
    SELECT to_address, timestamp_utc, false
    FROM arrivals JOIN wallet_transactions ON from_address = address AND timestamp_utc >= arrived
    WHERE to_address IS NOT NULL AND amount > 0 AND timestamp_utc <= $now
)
SELECT address, min(arrived) AS reached_at, bool_or(is_seed) AS is_seed FROM arrivals GROUP BY ALL
