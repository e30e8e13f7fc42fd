"""DuckDB reference queries for validating the Spark corpus jobs that can be expressed in SQL."""

_WORDS_CTE = r"""
split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words, len(words) AS n_words
    FROM documents
),
numbered AS (
    SELECT doc_id, n_words, unnest(words) AS word, generate_subscripts(words, 1) AS word_no
    FROM split
)"""

# Flag each word covered by an n-gram that occurs more than once within the given scope.
_COVERED_WORDS_CTE = """
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND {size} - 1 FOLLOWING
    ) AS passage
    FROM numbered
),
counted AS (
    SELECT *, word_no + {size} - 1 <= n_words AND count(*) OVER (PARTITION BY {scope}) > 1 AS twice
    FROM windows
),
covered AS (
    SELECT *, bool_or(twice) OVER (
        PARTITION BY doc_id ORDER BY word_no ROWS {size} - 1 PRECEDING
    ) AS is_covered
    FROM counted
)"""

SUBSTRING_DEDUP_SQL = f"""
WITH {_WORDS_CTE}, {_COVERED_WORDS_CTE.format(size=35, scope="passage")}
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_covered) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY word_no) FILTER (NOT is_covered), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id"""

QUALITY_VERDICTS_SQL = rf"""
WITH {_WORDS_CTE}, {_COVERED_WORDS_CTE.format(size=3, scope="doc_id, passage")},
measured AS (
    SELECT *, length(array_to_string(['', ''] || words, '')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           regexp_extract_all(body, '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           (SELECT count(*) FROM covered WHERE doc_id = split.doc_id AND is_covered)
               AS n_repeat_words
    FROM split
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed
       AND 5 * n_symbols <= n_words
       AND word_chars BETWEEN 2 * n_words AND 15 * n_words
       AND 3 * n_dup_lines <= 2 * len(lines)
       AND 2 * len(regexp_extract_all(body, '\p{{Lu}}')) <= word_chars
       AND 2 * len(regexp_extract_all(body, '[0-9]')) <= word_chars AS kept
FROM measured"""
