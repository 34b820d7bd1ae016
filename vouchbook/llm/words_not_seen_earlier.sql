-- Each document without the words under 13-word windows that a smaller doc_id also has.
-- uses: document_words
WITH placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM document_words
),
windows AS (
    SELECT *, count(*) OVER ahead = 13 AS is_whole, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
copies AS (
    SELECT doc_id, place, word, is_whole AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS hit
    FROM windows
),
judged AS (
    SELECT *, bool_or(hit) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes
    FROM copies
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents
LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
