"""Naive DuckDB SQL reference implementations, used to validate some of the corpus jobs."""

DEDUP_LINES = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number,
           trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), boilerplate AS (
    SELECT content, true AS removed FROM (SELECT DISTINCT content, source FROM lines)
    WHERE content <> '' GROUP BY content HAVING count(*) >= 10
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(removed) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL), '') AS rest
    FROM lines LEFT JOIN boilerplate USING (content) GROUP BY doc_id
)
SELECT doc_id, source, coalesce(rest, text) AS text, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_removed, 0) AS n_lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def _lower_ascii(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


_LOWER_TEXT = _lower_ascii("coalesce(text, '')")
_NORMALISED_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

FIND_CONTAMINATION = f"""
WITH items AS (
    SELECT item_id, {_NORMALISED_WORDS} AS words, least(len(words), 13) AS size FROM benchmark
), ngrams AS (
    SELECT item_id, size, unnest([array_to_string(words[i:i + size - 1], ' ')
                                  FOR i IN range(1, len(words) - size + 2)]) AS ngram
    FROM items WHERE size > 0
), texts AS (
    SELECT doc_id, {_NORMALISED_WORDS} AS words FROM documents
), windows AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ')
                   FOR i IN range(1, len(words) - size + 2)]) AS ngram
    FROM texts, (SELECT DISTINCT size FROM ngrams)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
          FROM windows JOIN ngrams USING (size, ngram))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

GROUP_NEAR_DUPLICATES = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 4], ' ')
                                    FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.size + b.size - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

_URL_PART = "regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {})"

FILTER_URLS = f"""
WITH rules(verdict, domain, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), urls AS (
    SELECT page_id, {_lower_ascii(_URL_PART.format(1))} AS host, {_URL_PART.format(2)} AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""
