-- Each array element of each readable pull.
WITH arrays AS (
    SELECT *, json_extract(try_cast(body AS JSON), '$[*]') AS elements FROM $named_pulls WHERE readable
)
SELECT file_name, observed_wallet, pulled_at,
    generate_subscripts(elements, 1) - 1 AS record_pos, unnest(elements) AS r
FROM arrays
