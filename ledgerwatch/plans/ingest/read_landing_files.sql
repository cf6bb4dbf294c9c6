SELECT file_name, record_pos::INT AS record_pos, observed_wallet, pulled_at,
    if(json_type(r, '$.hash') = 'VARCHAR', r ->> 'hash', NULL) AS tx_hash,
    if(json_type(r, '$.timestamp') LIKE '%BIGINT', try_cast(r ->> 'timestamp' AS BIGINT), NULL)
        AS epoch_ms,
    if(json_type(r, '$.ownerAddress') = 'VARCHAR', r ->> 'ownerAddress', NULL) AS owner_address,
    if(json_type(r, '$.contractType') LIKE '%BIGINT', try_cast(r ->> 'contractType' AS BIGINT), NULL)
        AS contract_type,
    if(json_type(r, '$.confirmed') = 'BOOLEAN', (r ->> 'confirmed') = 'true', NULL) AS confirmed,
    coalesce(r::VARCHAR, 'null') AS record_json
FROM $pulled_records
