"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

import string

_LOWERCASE_ARGS = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"

REPEATED_LINES = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, generate_subscripts(parts, 1) AS position, unnest(parts) AS line FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_LOWERCASE_ARGS}) AS key
    FROM lines
),
shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
),
judged AS (SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT lang, unnest(regexp_split_to_array(translate(text, {_LOWERCASE_ARGS}), '[.,;:!?\x0A-\x0D]')) AS piece FROM documents
),
words AS (SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^ \t]+') AS w FROM pieces),
starts AS (SELECT lang, unnest(w) AS x, unnest(w[2:]) AS y, unnest(w[3:]) AS z FROM words),
ones AS (SELECT lang, x, count(*) AS f FROM starts GROUP BY ALL),
twos AS (SELECT lang, x, y, count(*) AS f FROM starts WHERE y IS NOT NULL GROUP BY ALL HAVING f >= 10),
threes AS (SELECT lang, x, y, z, count(*) AS f FROM starts WHERE z IS NOT NULL GROUP BY ALL HAVING f >= 10),
counts AS (SELECT lang, x AS part, f FROM ones UNION ALL SELECT lang, x || ' ' || y, f FROM twos),
cuts AS (
    SELECT lang, f AS a, 1 AS k, x AS head, y AS rest FROM twos
    UNION ALL SELECT lang, f, 1, x, y || ' ' || z FROM threes
    UNION ALL SELECT lang, f, 2, x || ' ' || y, z FROM threes
),
inside AS (SELECT lang, unnest([x || ' ' || y, y || ' ' || z]) AS phrase, f FROM threes),
scored AS (
    SELECT c.lang, head || ' ' || rest AS phrase, a, h.f AS l, t.f AS r,
        (1000000 * a::HUGEINT * a // (h.f::HUGEINT * t.f))::BIGINT AS score
    FROM cuts c
    JOIN counts h ON h.lang = c.lang AND h.part = head
    JOIN counts t ON t.lang = c.lang AND t.part = rest
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored s JOIN (SELECT lang, sum(f)::BIGINT AS n FROM ones GROUP BY lang) USING (lang)
WHERE NOT EXISTS (FROM inside i WHERE i.lang = s.lang AND i.phrase = s.phrase AND 100 * i.f >= 50 * s.a)
QUALIFY rank <= 2000
"""
