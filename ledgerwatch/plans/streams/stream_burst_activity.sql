SELECT * FROM $burst_activity
