SELECT * FROM alert_log WHERE alert_time BETWEEN $now - INTERVAL 1 HOUR AND $now
