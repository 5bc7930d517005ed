"""DuckDB SQL reference queries for the text jobs that have exact results."""

import string

_LOWER = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

EXACT_COPIES = r"""
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY content ORDER BY size DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, length(coalesce(text, '')) AS size,
             regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content FROM documents)
"""

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, array_to_string(words[start : start + 3], ' ') AS shingle
        FROM (SELECT *, unnest(range(1, greatest(len(words) - 2, 2))) AS start
              FROM (SELECT doc_id, regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+') AS words FROM documents)
              WHERE len(words) > 0)),
    sizes AS MATERIALIZED (SELECT doc_id, count(*) AS size FROM shingles GROUP BY ALL),
    sized AS MATERIALIZED (FROM shingles JOIN sizes USING (doc_id)),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS partner FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
    reached(doc_id, origin) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT partner, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, {_WORDS} AS words FROM documents),
    windows AS MATERIALIZED (
        SELECT item, unnest(list_transform(range(1, greatest(len(words) - 8, 2)), lambda i: words[i : i + 9])) AS run
        FROM (SELECT coalesce(item_id::VARCHAR, '') AS item, {_WORDS} AS words FROM benchmark) WHERE len(words) > 0),
    runs AS (
        SELECT doc_id, size, generate_subscripts(words, 1) AS start,
               unnest(list_transform(words, lambda word, i: words[i : i + size - 1])) AS run
        FROM docs, (SELECT DISTINCT len(run) AS size FROM windows)),
    hits AS (
        SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
        FROM (SELECT doc_id, item, unnest(range(start, start + len(run))) AS place FROM runs JOIN windows USING (run))
        GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
