"""Plain DuckDB statements of the corpus queries that have one exact result. The tests compare the queries with them."""


def _ascii_lower(text: str) -> str:
    return f"translate(coalesce({text}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


# Five hexadecimal digits of the digest are four digits in base 32.
WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest FROM pages
), ranked AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload) AS first_id,
        row_number() OVER (PARTITION BY payload ORDER BY page_id NULLS LAST) = 1 AS is_first
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            ((('0x' || substr(digest, n // 4 * 5 + 1, 5))::INTEGER >> (15 - n % 4 * 5)) & 31) + 1
        ] FOR n IN range(32)
    ], '') AS payload_digest,
    if(is_first, 'response', 'revisit') AS record_type, if(is_first, NULL, first_id) AS refers_to,
    NULL::VARCHAR AS problem
FROM ranked
"""

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    row_number() OVER (PARTITION BY text ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY text)
"""

BENCHMARK_OVERLAP_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id,
        regexp_extract_all({_ascii_lower("text")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item,
        regexp_extract_all({_ascii_lower("text")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        least(len(words), 13) AS width
    FROM benchmark
), windows AS (
    SELECT item, width,
        unnest([array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)]) AS passage
    FROM items WHERE width > 0
), passages AS (
    SELECT number, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)]) AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM texts)
), hits AS (
    SELECT number, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS found
    FROM (SELECT number, item, unnest(range(start, start + width)) AS word FROM passages JOIN windows USING (passage))
    GROUP BY number
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (number)
"""

SIMILAR_DOCUMENTS_SQL = rf"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, list_distinct([
        array_to_string(words[n:n + 2], ' ') FOR n IN range(1, greatest(len(words) - 2, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_ascii_lower("text")}, '[^\x20\x09-\x0D]+') AS words FROM documents)
), members AS (
    SELECT number, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.number AS source, b.number AS target
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.number, b.number, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT number, doc_id AS other_id FROM sets
    UNION
    SELECT target, other_id FROM reached JOIN links ON number = source
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT number, min(other_id) AS component_id FROM reached GROUP BY number) USING (number)
"""
