WITH paid AS (
    SELECT *, list_transform(['$.contractType', '$.cost.fee', '$.cost.energy_usage_total'],
        lambda p: if(json_type(r, p) LIKE '%BIGINT', try_cast(r ->> p AS BIGINT), NULL)) AS numbers
    FROM $latest_pulled_records
    WHERE from_address = observed_wallet
)
SELECT observed_wallet, numbers[1] AS contract_type, count(*) AS tx_count,
    count(*) FILTER (json_type(r, '$.contractRet') = 'VARCHAR' AND (r ->> 'contractRet') <> 'SUCCESS')
        AS failed_count,
    coalesce(sum(numbers[2]), 0)::DECIMAL(38, 0) AS total_fee,
    coalesce(sum(numbers[3]), 0)::DECIMAL(38, 0) AS total_energy
FROM paid GROUP BY ALL
