"""Reference DuckDB SQL for the exact corpus queries. The tests compare each query's output with its reference.

The SQL is deliberately brute-force: it enumerates every window and counts every pair.
"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\r\n]+[\r\n]*') AS pieces FROM documents)),
marked AS (
    SELECT *, row_number() OVER (PARTITION BY rtrim(piece, chr(10) || chr(13)) ORDER BY doc_id, place) > 1 AS gone
    FROM lines)
SELECT doc_id,
       regexp_extract(text, '^[\r\n]*') || coalesce(string_agg(piece, '' ORDER BY place) FILTER (NOT gone), '') AS text,
       count(piece) AS n_lines, count(*) FILTER (gone) AS n_removed
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id, documents.text
"""

DEDUPLICATED_SUBSTRINGS = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
copies AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, unnest(range(1, len(words) - 48)) AS start,
                 unnest([md5(array_to_string(words[i:i + 49], ' ')) FOR i IN range(1, len(words) - 48)]) AS passage
          FROM texts)
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN (SELECT doc_id, unnest(range(start, start + 50)) AS place FROM copies) USING (doc_id, place)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATES = rf"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles AS a JOIN shingles AS b USING (shingle) WHERE a.doc_id != b.doc_id GROUP BY ALL)
    JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.size + b.size - common)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id,
       (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, size
"""

_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WINDOWS = """
    unnest(range(1, len(words) - width + 2)) AS start,
    unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 13) AS width FROM benchmark),
hits AS (
    SELECT doc_id, item, unnest(range(found.start, found.start + width)) AS place
    FROM (SELECT doc_id, width, {_WINDOWS} FROM texts, (SELECT DISTINCT width FROM items WHERE width > 0)) AS found
    JOIN (SELECT item, {_WINDOWS} FROM items WHERE width > 0) USING (passage))
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
