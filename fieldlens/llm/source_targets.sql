-- Each document's size and its source's target: weights 1, 2, 3 in turn, at most three repeats.
-- Sources fill up in order of room per weight, and the level is the highest that any prefix allows.
WITH sized AS (
    SELECT doc_id, source,
        len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), weighted AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT *, (sum(source_size) OVER () - coalesce(sum(3 * source_size) OVER filled, 0))
        / (sum(weight) OVER () - coalesce(sum(weight) OVER filled, 0)) AS level
    FROM weighted
    WINDOW filled AS (
        ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT doc_id, size, source_size,
    least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN weighted ON sized.source IS NOT DISTINCT FROM weighted.source
