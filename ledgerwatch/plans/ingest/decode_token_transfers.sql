WITH calls AS (
    SELECT *, list_transform(
        ['parameter._to', 'parameter.to', 'contract_address', 'parameter._value', 'parameter.value'],
        lambda p: if(json_type(r, '$.trigger_info.' || p) = 'VARCHAR',
            nullif(r ->> ('$.trigger_info.' || p), ''), NULL)) AS filled,
        if(json_type(r, '$.trigger_info.parameter._value') IS NULL, filled[5], filled[4]) AS units
    FROM $latest_pulled_records
    WHERE (r ->> '$.trigger_info.methodName') = 'transfer' AND (r ->> 'contractRet') = 'SUCCESS'
)
SELECT transaction_id, observed_wallet, nullif(from_address, '') AS sender,
    coalesce(filled[1], filled[2]) AS recipient, filled[3] AS token_contract,
    if(json_type(r, '$.toAddressTag') = 'VARCHAR', nullif(r ->> 'toAddressTag', ''), NULL) AS token_tag,
    if(regexp_full_match(units, '[0-9]{1,38}'), units, NULL)::DECIMAL(38, 0) AS base_units
FROM calls
