"""DuckDB equivalents of the parts of the corpus queries that can be expressed in SQL."""

# Equivalent of quality_verdicts, without the distances and the `kept` flag that depends on them.
BASE_QUALITY_COUNTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER eight AS run, count(*) OVER eight AS n
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)),
repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeated
    FROM (SELECT * FROM windows WHERE n = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
         range(8) AS steps(step)
    GROUP BY 1),
lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_again
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM split)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY 1)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       coalesce(n_again, 0) AS n_dup_lines, coalesce(n_repeated, 0) AS n_repeat_words,
       len(words) < 20 OR 100 * coalesce(n_repeated, 0) > 30 * len(words) AS base_failed
FROM split LEFT JOIN repeated USING (doc_id) LEFT JOIN lines USING (doc_id)
"""
