-- Each pull with the wallet and time in its name, and whether it can be read.
WITH named AS (
    SELECT *, regexp_extract(file_name, '(?s)^(.+)_([0-9]{8}T[0-9]{6})Z\.json\z', ['w', 't']) AS part
    FROM raw_pulls
)
SELECT file_name, body, part.w AS observed_wallet,
    try_strptime(part.t, '%Y%m%dT%H%M%S') AS pulled_at,
    pulled_at IS NOT NULL AND coalesce(json_type(try_cast(body AS JSON)) = 'ARRAY', false) AS readable
FROM named
