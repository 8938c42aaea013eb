"""Independent DuckDB SQL reference queries for the columns of :mod:`farelane.llm.queries` that must match exactly."""

_WORD = r"'[^\x20\x09-\x0D]+'"

_WORDS = f"""
SELECT doc_id, source, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), {_WORD}) AS words
FROM documents"""

_LINES = f"""
SELECT * FROM (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents)
) WHERE regexp_matches(line, {_WORD})"""

_FIVE_WORDS = " || ' ' || ".join(
    f"lead(word, {offset}) OVER in_text" for offset in range(5)
)

BASE_QUALITY_MEASURES = f"""
WITH texts AS ({_WORDS}),
windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, phrase) AS found
    FROM (
        SELECT doc_id, start, {_FIVE_WORDS} AS phrase
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
        WINDOW in_text AS (PARTITION BY doc_id ORDER BY start)
    ) WHERE phrase IS NOT NULL
),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS words_in_repeats
    FROM (SELECT doc_id, start, unnest(range(5)) AS step FROM windows WHERE found > 1) GROUP BY doc_id
),
lines AS (SELECT doc_id, count(*) - count(DISTINCT line) AS repeated_lines FROM ({_LINES}) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(repeated_lines, 0) AS n_dup_lines,
       coalesce(words_in_repeats, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)"""

DOCUMENT_AND_SOURCE_SIZES = f"""
SELECT doc_id, len(words) AS size, CAST(sum(len(words)) OVER (PARTITION BY source) AS BIGINT) AS source_size
FROM ({_WORDS})"""

RESPONSES_AND_REVISITS = """
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', 1 + CAST('0b' || substr(bits, 5 * digit + 1, 5) AS INTEGER), 1)
           FOR digit IN range(32)
       ], '') AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM (
    SELECT *, min(page_id) OVER (PARTITION BY payload) AS first_id,
           CAST(CAST(unhex(sha1(payload)) AS BIT) AS VARCHAR) AS bits
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)"""
