SELECT transaction_id AS tx_id, observed_wallet, timestamp_utc,
    if(amount::DOUBLE = 0, NULL, try_cast(amount AS DECIMAL(38, 8))) AS amount,
    if(json_type(r, '$.contractType') LIKE '%BIGINT', try_cast(r ->> 'contractType' AS BIGINT), NULL)
        AS contract_type,
    if(json_type(r, '$.block') LIKE '%BIGINT', try_cast(r ->> 'block' AS BIGINT), NULL)
        AS block_number,
    if(json_type(r, '$.confirmed') = 'BOOLEAN', (r ->> 'confirmed') = 'true', NULL) AS confirmed,
    if(json_type(r, '$.contractRet') = 'VARCHAR', r ->> 'contractRet', NULL) AS contract_result
FROM $latest_pulled_records
