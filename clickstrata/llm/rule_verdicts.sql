-- Per document, its counts of words, symbols and repeats, and what it loses with its host's frequent lines.
WITH docs AS MATERIALIZED (
    SELECT *, row_number() OVER () AS doc_no, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, source, text, count(*) AS copies FROM documents GROUP BY ALL)),
windows AS (
    SELECT doc_no, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM (SELECT doc_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
    WINDOW onward AS (PARTITION BY doc_no ORDER BY place)),
repeats AS (
    SELECT doc_no, count(DISTINCT place + step) AS repeated
    FROM (FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_no, phrase) > 1), range(3) steps(step)
    GROUP BY doc_no),
forms AS (
    SELECT *, regexp_replace(regexp_replace(lower(line), '[\s\x0B\p{P}]+', '', 'g'), '[0-9]+', '0', 'g') AS form
    FROM (SELECT doc_no, source, count(*) OVER (PARTITION BY source) AS host_docs, unnest(lines) AS line FROM docs)),
judged AS (
    SELECT *, holders > 200 OR holders >= 5 AND holders > 0.01 * host_docs AS is_frequent
    FROM (SELECT *, count(DISTINCT doc_no) OVER (PARTITION BY source, form) AS holders FROM forms)),
losses AS (
    SELECT doc_no, count(*) FILTER (is_frequent) AS removed, sum(length(line)) AS all_chars,
           sum(if(is_frequent, 0, length(line))) AS kept_chars
    FROM judged GROUP BY doc_no),
measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS word_chars,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, coalesce(removed, 0) AS n_removed_lines,
           n_removed_lines > 0 AND (kept_chars < 100 OR kept_chars < 0.25 * all_chars) AS depleted,
           unnest(range(copies)) AS copy
    FROM docs LEFT JOIN repeats USING (doc_no) LEFT JOIN losses USING (doc_no))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT (base_failed OR depleted) AS kept, n_removed_lines, depleted
FROM measured
