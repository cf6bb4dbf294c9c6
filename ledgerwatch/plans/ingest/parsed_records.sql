-- Each record with its transaction values, its exact amount as text, and why it is rejected.
WITH extracted AS (
    SELECT *,
        list_transform(
            ['hash', 'transaction_id', 'toAddress', 'contractData.to_address',
             'contractData.receiver_address', 'tokenInfo.tokenAbbr', 'tokenInfo.tokenName',
             'toAddressTag'],
            lambda p: if(json_type(r, '$.' || p) = 'VARCHAR', nullif(r ->> ('$.' || p), ''), NULL)
        ) AS filled,
        if(json_type(r, '$.timestamp') LIKE '%BIGINT', try_cast(r ->> 'timestamp' AS BIGINT), NULL)
            AS millis,
        if(json_type(r, '$.ownerAddress') = 'VARCHAR', r ->> 'ownerAddress', NULL) AS from_address,
        CASE
            WHEN json_type(r, '$.tokenInfo.tokenDecimal') IS NULL THEN 6
            WHEN regexp_full_match(r ->> '$.tokenInfo.tokenDecimal', '[0-9]+')
                THEN (r ->> '$.tokenInfo.tokenDecimal')::INT
        END AS decimals,
        CASE
            WHEN json_type(r, '$.trigger_info.parameter._value') IS NOT NULL
                THEN '$.trigger_info.parameter._value'
            WHEN coalesce(r ->> 'amount', '') = '' OR (r -> 'amount')::VARCHAR IN ('0', '0.0')
                THEN '$.contractData.amount'
            ELSE '$.amount'
        END AS units_path,
        if(regexp_full_match(r ->> units_path, '[0-9]+'), r ->> units_path, '0') AS units,
        repeat('0', decimals) || units AS padded
    FROM $pulled_records
)
SELECT file_name, observed_wallet, pulled_at, record_pos, r, from_address,
    coalesce(filled[1], filled[2]) AS transaction_id,
    epoch_ms(if(millis BETWEEN 1 AND 253402300799999, millis, NULL)) AS timestamp_utc,
    coalesce(filled[3], filled[4], filled[5]) AS to_address,
    coalesce(filled[6], filled[7], filled[8]) AS token,
    left(padded, length(units)) || '.' || right(padded, decimals) AS amount,
    CASE
        WHEN json_type(r) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN transaction_id IS NULL THEN 'missing_id'
        WHEN timestamp_utc IS NULL THEN 'bad_timestamp'
        WHEN from_address IS NULL THEN 'missing_sender'
        WHEN decimals IS NULL THEN 'bad_decimals'
        WHEN json_type(r, '$.contractData') = 'NULL'
            AND (filled[3] IS NULL OR units_path = '$.contractData.amount') THEN 'null_contract_data'
        WHEN try_cast(amount AS DECIMAL(38, 8)) IS NULL THEN 'amount_overflow'
    END AS reason
FROM extracted
