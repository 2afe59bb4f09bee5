"""DuckDB reference queries that the tests use to validate job results expressible in SQL."""

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER copies AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY content)
"""

# Covers all of source mixing except the seeded sampling. A level is the word count per unit of
# weight, assuming only the sources with the highest size-to-weight ratios stay below their cap.
# The maximum level allocates the full budget.
SOURCE_TARGETS = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
),
levels AS (
    SELECT sum(source_size) OVER () AS budget,
           3 * (budget - sum(source_size) OVER roomiest) AS held,
           (budget - held) / sum(weight) OVER roomiest AS level
    FROM sources WINDOW roomiest AS (ORDER BY source_size / weight DESC)
)
SELECT doc_id, size, source_size,
       least(weight * (SELECT max(level) FROM levels), 3 * source_size) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
