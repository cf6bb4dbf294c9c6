WITH marked AS (
    SELECT *, (timestamp_utc, from_address, to_address, token, amount) AS content,
        content IS DISTINCT FROM lag(content) OVER (
            PARTITION BY transaction_id, observed_wallet ORDER BY pulled_at, record_pos) AS changed
    FROM structured_records
), versioned AS (
    SELECT *, (count(*) FILTER (changed) OVER (
        PARTITION BY transaction_id, observed_wallet ORDER BY pulled_at, record_pos))::INT AS version_no
    FROM marked
), versions AS (
    SELECT transaction_id, observed_wallet, version_no, timestamp_utc, from_address, to_address,
        token, amount, min(pulled_at) AS valid_from, count(*) AS sightings
    FROM versioned GROUP BY ALL
)
SELECT * EXCLUDE (sightings),
    lead(valid_from) OVER (PARTITION BY transaction_id, observed_wallet ORDER BY version_no) AS valid_to,
    sightings
FROM versions
