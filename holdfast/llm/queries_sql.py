"""DuckDB reference SQL for the corpus queries. Assumes document ids are unique."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

_LINES_SQL = """
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
"""

DEDUPLICATED_LINES = f"""
WITH lines AS ({_LINES_SQL}),
written AS (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY number) AS place
    FROM lines WHERE regexp_matches(line, {_WORD_PATTERN})
),
deleted AS (
    SELECT doc_id, number, place FROM written
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY doc_id, number) > 1
),
runs AS (
    SELECT doc_id, min(number) AS first_line, max(number) AS last_line
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run FROM deleted
    )
    GROUP BY doc_id, run
),
reports AS (
    SELECT doc_id, sum(last_line - first_line + 1) AS n_lines,
        string_agg(first_line || '-' || last_line, ',' ORDER BY first_line) AS removed
    FROM runs GROUP BY doc_id
),
gone AS (SELECT doc_id, unnest(generate_series(first_line, last_line)) AS number FROM runs),
kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS rest
    FROM lines ANTI JOIN gone USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, if(text IS NULL, NULL, coalesce(rest, '')) AS text,
    coalesce(n_lines, 0)::BIGINT AS n_removed_lines, coalesce(removed, '') AS removed
FROM documents LEFT JOIN kept USING (doc_id) LEFT JOIN reports USING (doc_id)
"""

RULE_VERDICTS = rf"""
WITH split AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words
    FROM documents
),
line_counts AS (
    SELECT doc_id, count(*) AS written, count(DISTINCT line) AS different
    FROM ({_LINES_SQL}) WHERE regexp_matches(line, {_WORD_PATTERN}) GROUP BY doc_id
),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER eight AS spelled
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
),
recurring AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, spelled) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS covered FROM recurring) GROUP BY doc_id
),
measured AS (
    SELECT doc_id, source, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
        coalesce(written, 0) AS n_lines, coalesce(written - different, 0) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words
    FROM split LEFT JOIN line_counts USING (doc_id) LEFT JOIN repeats USING (doc_id)
),
ruled AS (
    SELECT *, n_words < 20 AS too_short, 100 * n_repeat_words > 30 * n_words AS repetitive,
        concat_ws(
            ',',
            if(too_short, 'too_short', NULL),
            if(repetitive, 'repetitive', NULL),
            if(10 * n_symbols > n_words, 'symbols', NULL),
            if(5 * n_capitals > 2 * word_chars, 'capitals', NULL),
            if(2 * n_dup_lines > n_lines, 'duplicate_lines', NULL),
            if(word_chars NOT BETWEEN 2 * n_words AND 15 * n_words, 'word_length', NULL)
        ) AS failed_rules
    FROM measured
),
hosts AS (
    SELECT source, count(*) AS n, count_if(failed_rules != '') AS failures
    FROM ruled WHERE source IS NOT NULL GROUP BY source
),
moments AS (
    SELECT *, avg(failures / n) OVER () AS mean, var_samp(failures / n) OVER () AS spread,
        avg(1 / n) OVER () AS sampling
    FROM hosts
),
shrunk AS (
    SELECT source,
        if(mean > 0 AND mean < 1, spread / (mean * (1 - mean)), 0) AS dispersion,
        1 / least(greatest((dispersion - sampling) / (1 - sampling), 1e-6), 0.5) - 1 AS strength,
        if(
            spread IS NULL OR sampling = 1,
            (failures + 1) / (n + 2),
            (failures + mean * strength) / (n + strength)
        ) AS rate
    FROM moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    too_short OR repetitive AS base_failed, failed_rules = '' AND (rate > 0.5) IS NOT TRUE AS kept,
    failed_rules, rate AS host_failure_rate, (rate > 0.5) IS TRUE AS host_blocked
FROM ruled LEFT JOIN shrunk USING (source)
"""
