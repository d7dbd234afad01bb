"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

QUALITY_VERDICTS = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents),
placed AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split),
windows AS (
    SELECT row_no, i, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM placed WINDOW w AS (PARTITION BY row_no ORDER BY i)),
repeats AS (
    SELECT row_no, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT row_no, unnest([i, i + 1, i + 2]) AS place
          FROM (SELECT * FROM windows WHERE three IS NOT NULL
                QUALIFY count(*) OVER (PARTITION BY row_no, three) > 1))
    GROUP BY row_no),
counts AS (
    SELECT doc_id, source, len(words) AS n_words, len(lines) AS n_lines, n_symbols,
           coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM split LEFT JOIN repeats USING (row_no)),
judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 50 THEN 'too_short' END,
        CASE WHEN 100 * n_repeat_words > 50 * n_words THEN 'repetitive' END,
        CASE WHEN 4 * n_symbols > n_words THEN 'symbols' END,
        CASE WHEN 2 * n_dup_lines > n_lines THEN 'duplicate_lines' END,
        CASE WHEN word_chars NOT BETWEEN 2 * n_words AND 20 * n_words THEN 'word_length' END
    ) AS failed_rules FROM counts),
hosts AS (
    SELECT source, count(*) AS n, count(*) FILTER (failed_rules <> '') AS failed
    FROM judged WHERE source IS NOT NULL GROUP BY source),
moments AS (
    SELECT avg(failed / n) AS mean, var_pop(failed / n) AS spread, avg(1 / n) AS chance FROM hosts),
prior AS (
    SELECT mean, CASE WHEN chance < 1 AND spread > chance * mean * (1 - mean)
        THEN least(greatest((1 - chance) / (spread / (mean * (1 - mean)) - chance) - 1, 2), 1000)
        ELSE 1000 END AS strength
    FROM moments),
rates AS (SELECT source, (failed + mean * strength) / (n + strength) AS rate FROM hosts, prior)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       failed_rules = '' AND coalesce(rate <= 0.5, true) AS kept,
       rate AS host_failure_rate, coalesce(rate > 0.5, false) AS host_blocked, failed_rules
FROM judged LEFT JOIN rates USING (source)
"""

_LOWERCASED_TEXT = """
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

SOURCE_DIVERGENCE = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang,
           coalesce(source, '') AS source,
           regexp_extract_all({_LOWERCASED_TEXT}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents),
uses AS (SELECT row_no, lang, source, unnest(terms) AS term FROM docs),
kept AS (
    SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT row_no) >= 3),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, count(row_no) AS n, any_value(kept.n) AS lang_n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL),
shares AS (
    SELECT lang, source, term, n,
           1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER own AS p,
           1 + 1000000000::HUGEINT * (lang_n + 1) // sum(lang_n + 1) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)),
distances AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
         LEFT JOIN distances USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 200
"""
