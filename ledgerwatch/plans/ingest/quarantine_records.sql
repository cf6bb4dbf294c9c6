SELECT file_name, -1 AS record_pos, 'file' AS stage, 'unreadable_file' AS reason, body AS raw_text
FROM $named_pulls
WHERE NOT readable
UNION ALL
SELECT file_name, record_pos::INT, if(reason = 'amount_overflow', 'load', 'parse'), reason,
    coalesce(r::VARCHAR, 'null')
FROM $parsed_records
WHERE reason IS NOT NULL
