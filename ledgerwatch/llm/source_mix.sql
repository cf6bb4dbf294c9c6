-- Sizes and targets. Which documents fill a target depends on the seed, and isn't stated here.
WITH sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sized GROUP BY source
), levels AS (
    -- The words per unit of weight if just the sources that fill up before this one are full.
    SELECT (sum(source_size) OVER () - 3 * coalesce(sum(source_size) OVER earlier, 0))
           / (sum(weight) OVER () - coalesce(sum(weight) OVER earlier, 0)) AS level
    FROM sources
    WINDOW earlier AS (
        ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT doc_id, size, source_size,
       least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
