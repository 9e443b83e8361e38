-- The measures that the quality rules take before they remove any line.
WITH trigrams AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead AS trigram
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM document_words)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
), repeated_trigrams AS (
    SELECT * FROM trigrams QUALIFY count(trigram) OVER (PARTITION BY doc_id, trigram) > 1
), repeated_words AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeats
    FROM repeated_trigrams, range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM document_words
) LEFT JOIN repeated_words USING (doc_id)
