"""Brute-force DuckDB SQL reference implementations for testing the Spark corpus queries."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        if(len(words) = 1, words, [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])
    ) AS shingle
    FROM worded
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
), links AS (
    SELECT one, other FROM shared
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY 1, 2
"""

BENCHMARK_CONTAINMENT_SQL = r"""
WITH worded AS (
    SELECT is_item, id,
        regexp_extract_all(replace(lower(text), 'ß', 'ss'), '[\pL\pM\pN]+') AS words
    FROM (SELECT false, doc_id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark) AS texts(is_item, id, text)
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE is_item AND len(words) > 0
), shingles AS (
    SELECT DISTINCT is_item, id, unnest([
        concat_ws(' ', words[i],
            if(width > 1, words[i + 1], NULL), if(width > 2, words[i + 2], NULL),
            if(width > 3, words[i + 3], NULL), if(width > 4, words[i + 4], NULL))
        FOR i IN range(1, len(words) - width + 2)]) AS shingle
    FROM worded, widths WHERE NOT is_item OR width = least(len(words), 5)
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS n_shingles
    FROM shingles WHERE is_item
)
SELECT id AS doc_id, item_id, count(*) AS n_shared, n_shingles, count(*) / n_shingles AS containment
FROM shingles JOIN items USING (shingle) WHERE NOT is_item
GROUP BY id, item_id, n_shingles HAVING 100 * count(*) >= 80 * n_shingles
"""

TEXT_COUNTS_SQL = r"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS phrase
    FROM placed
), covered AS (
    SELECT doc_id, unnest(range(place - 7, place + 1)) AS place FROM (
        SELECT * FROM windows WHERE place >= 7
        QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    (SELECT count(DISTINCT place) FROM covered c WHERE c.doc_id = worded.doc_id) AS n_repeat_words
FROM worded
"""

FIRST_OCCURRENCE_LINES_SQL = r"""
WITH listed AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM listed)
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""
