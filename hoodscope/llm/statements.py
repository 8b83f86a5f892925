"""Reference DuckDB SQL for the reports in :mod:`hoodscope.llm.queries`.

The statements are written for clarity and ignore skew and cost. Learned and rule-based report columns are
omitted.
"""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NON_SPACE = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _build_words_sql(
    table: str, id_column: str, text_expr: str, pattern: str, ngram_size: int
) -> str:
    """Build SQL giving each word's 0-based ``pos`` and the n-gram ``run`` of up to ``ngram_size`` words from there."""
    return f"""
    SELECT *, count(*) OVER ahead AS run_words, string_agg(word, ' ') OVER ahead AS run
    FROM (SELECT {id_column}, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS pos
          FROM (SELECT {id_column}, regexp_extract_all({text_expr}, {pattern}) AS words FROM {table}))
    WINDOW ahead AS (PARTITION BY {id_column} ORDER BY pos ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING)"""


REPEATED_LINES_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, regexp_replace({_LOWER}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS line_key
    FROM (SELECT doc_id, unnest(parts) AS text, unnest(range(len(parts))) AS pos FROM split)),
repeated AS (
    SELECT line_key, max(doc_id) AS keeper FROM lines WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper <> doc_id) AS n_dropped,
    sha256(coalesce(string_agg(text, chr(10) ORDER BY pos) FILTER (keeper IS NULL OR keeper = doc_id), ''))
        AS kept_sha256
FROM lines LEFT JOIN repeated USING (line_key) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE words AS ({_build_words_sql("documents", "doc_id", _LOWER, _NON_SPACE, 3)}),
shingles AS (SELECT DISTINCT doc_id, run FROM words WHERE run_words = least(3, n_words)),
sizes AS (SELECT doc_id, count(run) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (run) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

QUALITY_MEASURES_SQL = f"""
WITH words AS ({_build_words_sql("documents", "doc_id", "text", _NON_SPACE, 3)}),
twice AS (SELECT doc_id, pos FROM words WHERE run_words = 3 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT pos) AS n FROM (SELECT doc_id, unnest(range(pos, pos + 3)) AS pos FROM twice)
    GROUP BY doc_id),
texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_NON_SPACE}) AS parts,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_NON_SPACE})] AS lines
    FROM documents)
SELECT doc_id, len(parts) AS n_words,
    length(body) - length(regexp_replace(body, {_NON_SPACE}, '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""

LICENSE_NAMES_SQL = f"""
WITH words AS ({_build_words_sql("documents", "doc_id", _LOWER, _ALPHANUMERIC, 4)}),
names(phrase, family) AS (
    VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'), ('cc by', 'cc-by'),
        ('mit license', 'mit')),
places AS (SELECT doc_id, pos, family FROM words JOIN names ON starts_with(run || ' ', phrase || ' '))
SELECT doc_id, len(regexp_extract_all({_LOWER}, {_ALPHANUMERIC})) AS n_words, count(pos) AS n_base,
    min(pos) AS first_word, max(pos) AS last_word,
    coalesce(string_agg(DISTINCT family, ',' ORDER BY family), '') AS base_labels
FROM documents LEFT JOIN places USING (doc_id) GROUP BY doc_id, text
"""

BENCHMARK_HITS_SQL = f"""
WITH words AS ({_build_words_sql("documents", "doc_id", _LOWER, _ALPHANUMERIC, 10)}),
item_words AS ({_build_words_sql("benchmark", "item_id", _LOWER, _ALPHANUMERIC, 10)}),
windows AS (SELECT * FROM item_words WHERE run_words = least(10, n_words)),
places AS (
    SELECT doc_id, item_id, d.pos, w.run_words FROM words d JOIN windows w USING (run)
    UNION
    SELECT doc_id, item_id, d.pos, w.run_words FROM words d JOIN (FROM windows WHERE run_words < 10) w USING (word)
    WHERE starts_with(d.run, w.run || ' ')),
hits AS (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(pos, pos + run_words)) AS pos FROM places),
found AS (
    SELECT doc_id, count(DISTINCT pos) AS hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(regexp_extract_all({_LOWER}, {_ALPHANUMERIC})) AS n_words, coalesce(hit, 0) AS n_hit,
    coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM documents LEFT JOIN found USING (doc_id)
"""

REPEATED_PASSAGES_SQL = f"""
WITH words AS ({_build_words_sql("documents", "doc_id", "text", _NON_SPACE, 13)}),
repeats AS (SELECT doc_id, pos FROM words WHERE run_words = 13 QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)),
removed AS (SELECT DISTINCT doc_id, unnest(range(pos, pos + 13)) AS pos, true AS gone FROM repeats)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY pos) FILTER (gone IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, pos) GROUP BY doc_id
"""
