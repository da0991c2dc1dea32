"""DuckDB reference implementations of the exact corpus queries, written for clarity over speed."""

_WORDS = r"""
split AS MATERIALIZED (
    SELECT row_number() OVER () AS id, doc_id, source, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS MATERIALIZED (
    SELECT id, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
        len(words) AS n_words
    FROM split
)"""


def _word_windows_sql(size: int) -> str:
    """Build a CTE of sliding windows of ``size`` words, truncated at the end of each text."""
    return f"""
windows AS MATERIALIZED (
    SELECT id, doc_id, place, place + {size - 1} <= n_words AS whole,
        string_agg(word, ' ') OVER (
            PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING
        ) AS passage
    FROM words
)"""


SUBSTRING_DEDUP = f"""
WITH {_WORDS}, {_word_windows_sql(20)},
repeats AS (
    SELECT id, place FROM windows WHERE whole AND doc_id IS NOT NULL
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
        OR place > min(place) OVER (PARTITION BY passage, doc_id)
),
removed AS (SELECT id, unnest(range(place, place + 20)) AS place FROM repeats),
kept AS (
    SELECT id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM words ANTI JOIN removed USING (id, place) GROUP BY id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (id)
"""

HOST_QUALITY_RULES = rf"""
WITH {_WORDS}, {_word_windows_sql(5)},
repeats AS (
    SELECT id, place FROM windows WHERE whole QUALIFY count(*) OVER (PARTITION BY id, passage) > 1
),
repeated_words AS (
    SELECT id, count(DISTINCT place) AS repeated
    FROM (SELECT id, unnest(range(place, place + 5)) AS place FROM repeats) GROUP BY id
),
repeated_lines AS (
    SELECT id, count(*) - count(DISTINCT line) AS surplus
    FROM (SELECT id, unnest(string_split(text, chr(10))) AS line FROM split)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY id
),
measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        coalesce(surplus, 0) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed, source AS host
    FROM split LEFT JOIN repeated_words USING (id) LEFT JOIN repeated_lines USING (id)
),
hosts AS (
    SELECT host, count(*)::DOUBLE AS n, sum(base_failed::INT)::DOUBLE AS failures
    FROM measured WHERE host IS NOT NULL GROUP BY host
),
moments AS (
    SELECT sum(failures) / sum(n) AS mean, mean * (1 - mean) AS noise,
        sum(failures * failures / n) - sum(failures) * mean - noise * (count(*) - 1) AS excess,
        noise * (sum(n) - sum(n * n) / sum(n) - (count(*) - 1)) AS possible,
        CASE WHEN excess > 0 AND possible > 0
            THEN least(greatest(possible / excess - 1, 2), 1000) ELSE 1000 END AS weight
    FROM hosts
),
rates AS (
    SELECT host,
        (failures + (SELECT mean * weight FROM moments)) / (n + (SELECT weight FROM moments))
            AS rate
    FROM hosts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT (base_failed OR coalesce(rate > 0.5, false)) AS kept,
    host, rate AS host_failure_rate, coalesce(rate > 0.5, false) AS host_rejected
FROM measured LEFT JOIN rates USING (host)
"""

NGRAM_JACCARD_JOIN = f"""
WITH RECURSIVE {_WORDS}, {_word_windows_sql(5)},
texts AS MATERIALIZED (
    SELECT text, min(id) AS id, min(doc_id) AS copy_of, count(*) AS copies FROM split GROUP BY text
),
shingles AS MATERIALIZED (
    SELECT id, passage, count(*) OVER (PARTITION BY id) AS size
    FROM (
        SELECT DISTINCT id, passage FROM windows SEMI JOIN texts USING (id) WHERE whole OR place = 1
    )
),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM shingles a JOIN shingles b ON a.passage = b.passage AND a.id != b.id
    GROUP BY a.id, b.id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached(id, member) AS (
    SELECT id, copy_of FROM texts
    UNION SELECT other, member FROM reached JOIN links USING (id)
),
classes AS (SELECT id, min(member) AS class_id FROM reached GROUP BY id),
linked AS (
    SELECT links.id, sum(copies) AS others FROM links JOIN texts ON texts.id = other GROUP BY ALL
)
SELECT doc_id, class_id, (copies - 1 + coalesce(others, 0))::BIGINT AS n_links, copy_of
FROM (SELECT doc_id, text FROM split)
JOIN texts USING (text) JOIN classes USING (id) LEFT JOIN linked USING (id)
"""
