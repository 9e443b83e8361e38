-- The token counts and add-one scores beside which the language model's scores stand. The end token is ''.
-- The table training_ids lists the documents that are learned from.
WITH corpus_tokens AS (
    SELECT doc_id, unnest(words || ['']) AS word
    FROM document_words
), folded_tokens AS (
    SELECT doc_id, translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS token
    FROM corpus_tokens
), training_counts AS (
    SELECT token, count(*) AS seen FROM folded_tokens JOIN training_ids USING (doc_id) GROUP BY token
), training_totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM training_counts
)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM folded_tokens LEFT JOIN training_counts USING (token), training_totals
GROUP BY doc_id, train_tokens
