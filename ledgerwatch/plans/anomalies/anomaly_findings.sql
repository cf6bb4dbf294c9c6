-- The rows of the anomaly report, without the wording of their reasons.
SELECT wallet, transaction_id, 'large_transaction' AS anomaly_type, amount::DOUBLE AS amount
FROM $large_transactions
UNION ALL SELECT wallet, NULL, 'burst_activity', NULL FROM $burst_activity
UNION ALL SELECT wallet, transaction_id, 'new_counterparty', amount FROM $new_counterparties
