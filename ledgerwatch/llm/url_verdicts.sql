WITH parts AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), matched AS (
    SELECT *,
           CASE WHEN '.' || host LIKE '%.example.org' AND path LIKE '/en/1%' THEN 'example.org/en/1'
                WHEN '.' || host LIKE '%.example.org' AND path LIKE '/es/%' THEN 'example.org/es/'
                WHEN '.' || host LIKE '%.com' AND path LIKE '/de/%' THEN 'com/de/'
                WHEN '.' || host LIKE '%.com' AND path LIKE '/fr/%' THEN 'com/fr/'
                WHEN '.' || host LIKE '%.org' AND path LIKE '/%' THEN 'org/' END AS rule,
           list_filter(
               ['*-pills.*', '*casino*', '*-bets.*', 'adult-*', '*porn*', 'spam-*', 'ads.*', 'ads-*'],
               lambda pattern: '.' || host LIKE '%.' || replace(pattern, '*', '%')
           )[1] AS longest_pattern
    FROM parts
)
SELECT page_id, host, path, rule,
       CASE WHEN rule IN ('org/', 'com/fr/') OR coalesce(rule, longest_pattern) IS NULL THEN 'allow'
            ELSE 'block' END AS verdict,
       CASE WHEN rule IS NULL THEN longest_pattern END AS host_pattern
FROM matched
