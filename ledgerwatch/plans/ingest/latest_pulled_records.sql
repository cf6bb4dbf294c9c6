-- The last loadable record of each transaction and wallet.
SELECT * FROM $parsed_records
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id, observed_wallet ORDER BY pulled_at DESC, record_pos DESC) = 1
