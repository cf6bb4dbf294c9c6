SELECT * FROM $stream_new_counterparties WHERE timestamp_utc BETWEEN $now - INTERVAL 30 DAY AND $now
