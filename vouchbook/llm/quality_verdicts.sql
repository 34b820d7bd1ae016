-- Each document's basic measures, and its verdict under the base rules and the default rules.
-- uses: document_words
WITH repeated_windows AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM document_words
    ) AS first
    JOIN (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place
        FROM document_words
    ) AS second USING (doc_id, place)
    JOIN (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 2 AS place
        FROM document_words
    ) AS third USING (doc_id, place)
    QUALIFY count(*) OVER (PARTITION BY doc_id, first.word, second.word, third.word) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM repeated_windows, range(3) AS steps (step)
    GROUP BY doc_id
),
measured AS (
    SELECT
        *,
        [line FOR line IN string_split(body, chr(10)) IF line ~ '.*[^\x20\x09-\x0D].*'] AS lines
    FROM document_words
    LEFT JOIN covered USING (doc_id)
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed
        AND 100 * n_symbols <= 20 * n_words
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words
        AND 100 * n_dup_lines <= 50 * len(lines)
        AND 100 * len([w FOR w IN words IF regexp_matches(w, '\p{L}')]) >= 70 * n_words
        AND 100 * len([w FOR w IN words IF regexp_matches(w, '^\p{Lu}{2}')]) <= 40 * n_words AS kept
FROM measured
