-- uses: lowered_documents
WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM lowered_documents
), places AS (
    SELECT doc_id, label, unnest([i FOR i IN range(len(words)) IF words[i + 1:i + len(phrase)] = phrase]) AS word
    FROM texts, (
        VALUES (['cc', 'by'], 'cc-by'), (['general', 'public', 'license'], 'gpl'), (['all', 'rights', 'reserved'], 'reserved')
    ) phrases (phrase, label)
    WHERE list_has_all(words, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(word) AS n_base, min(word) AS first_word, max(word) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY doc_id
