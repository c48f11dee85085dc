"""DuckDB reference SQL for the built-in corpus queries, covering the columns that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

from ordersight.llm.text import WORD

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORDS = f"regexp_extract_all({_LOWERED}, '{WORD}')"

SOURCE_TARGETS_SQL = f"""
WITH RECURSIVE sized AS (SELECT doc_id, source, len({_WORDS}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
),
levels(step, level) AS (
    SELECT 0, 0::DOUBLE
    UNION ALL
    SELECT step + 1, (
        SELECT (sum(source_size) - 3 * sum(source_size * full_up::INT)) / nullif(sum(weight * (NOT full_up)::INT), 0)
        FROM (SELECT *, level * weight > 3 * source_size AS full_up FROM sources)
    )
    FROM levels WHERE step <= (SELECT count(*) FROM sources)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.vector, c.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""

NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle)
    WHERE a.doc_id <> b.doc_id GROUP BY ALL
),
links AS (
    SELECT common.doc_id, other FROM common JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 80 * (a.n + b.n - common.n)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT reach.doc_id, other FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, n AS n_shingles, (SELECT min(reached) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INT + 1] FOR i IN range(1, 160, 5)], ''
    ) AS payload_digest,
    if(page_id = latest, 'response', 'revisit') AS record_type, nullif(latest, page_id) AS refers_to
FROM payloads
"""

# DuckDB has no CRC-32 function, so it is computed here; 3988292384 is its reflected polynomial.
BENCHMARK_LIKE_SAMPLE_SQL = rf"""
WITH features AS (
    SELECT doc_id, is_target, unnest(regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM (SELECT doc_id, false AS is_target, text FROM documents UNION ALL SELECT NULL, true, text FROM benchmark)
),
bits AS (SELECT DISTINCT word, bin(word) AS digits FROM features),
buckets AS (
    SELECT word, xor(4294967295, list_reduce(
        [4294967295] || [digits[i + 8 - 2 * (i % 8)]::BIGINT FOR i IN range(length(digits))],
        lambda crc, digit: xor(crc >> 1, 3988292384 * (xor(crc, digit) & 1))
    )) % 10000 AS bucket
    FROM bits
),
totals AS (
    SELECT bucket, count(*) FILTER (NOT is_target)::DOUBLE AS s, count(*) FILTER (is_target)::DOUBLE AS t
    FROM features JOIN buckets USING (word) GROUP BY bucket
),
gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM totals
),
weights AS (
    SELECT doc_id, count(word) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
        (('0x' || sha256('2024:' || doc_id)[1:8])::BIGINT + 0.5::DOUBLE) / 4294967296 AS uniform
    FROM documents LEFT JOIN (features JOIN buckets USING (word) JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id
),
scores AS (SELECT *, (weight + floor(-1000 * ln(-ln(uniform))))::BIGINT AS score FROM weights),
drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank FROM scores WHERE n_features >= 20
    QUALIFY rank <= 10 * count(*) OVER () // 100
)
SELECT doc_id, n_features, weight, score, rank FROM scores LEFT JOIN drawn USING (doc_id)
"""

# Each piece is a match plus the text since the previous match, so a running sum of piece lengths gives the end offsets.
SECRET_SPANS_SQL = f"""
WITH kinds(place, kind, pattern, shortest) AS (VALUES
    (1, 'assign', '(?:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)', 8),
    (2, 'access', '(AKIA[A-Z0-9]+)', 16),
    (3, 'hex', '([0-9a-f]{{32,}})', 32)
),
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, coalesce(text, '') AS whole, {_LOWERED} AS lowered FROM documents
),
searches AS (
    SELECT *, if(kind = 'assign', lowered, whole) AS searched, '(?s).*?(' || pattern || ')|.+' AS piece
    FROM texts, kinds
),
pieces AS (
    SELECT number, place, kind, shortest, regexp_extract_all(searched, piece) AS stretches,
        regexp_extract_all(searched, piece, 1) AS matches, regexp_extract_all(searched, piece, 2) AS secrets
    FROM searches
),
spans AS (
    SELECT number, place, kind, sum(length(stretch)) OVER (PARTITION BY number, kind ORDER BY step) AS after,
        after - length(matched) AS start
    FROM (
        SELECT number, place, kind, shortest, generate_subscripts(stretches, 1) AS step, unnest(stretches) AS stretch,
            unnest(matches) AS matched, unnest(secrets) AS secret
        FROM pieces
    )
    QUALIFY length(secret) >= shortest
)
SELECT doc_id, count(*) FILTER (kind = 'assign') AS n_assign, count(*) FILTER (kind = 'access') AS n_access,
    count(*) FILTER (kind = 'hex') AS n_hex,
    sha256(coalesce(string_agg(kind || ':' || start || ':' || after, ',' ORDER BY start, place), '')) AS base_sha256
FROM texts LEFT JOIN spans USING (number) GROUP BY number, doc_id
"""
