WITH batch AS $latest_structured_rows
SELECT * FROM batch
UNION ALL BY NAME
SELECT * FROM wallet_transactions ANTI JOIN batch USING (tx_id, observed_wallet)
