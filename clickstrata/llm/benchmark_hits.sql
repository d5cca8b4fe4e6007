-- Per document, the words that lie in a window of 13 words of a benchmark item, or in a whole shorter item.
WITH texts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS text_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id, text FROM documents
          UNION ALL BY NAME SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark)),
runs AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM (SELECT text_no, is_item, item_id, len(words) AS n_words, unnest(words) AS word,
                 unnest(range(len(words))) AS place FROM texts)),
windows AS (SELECT DISTINCT item_id, run, len(run) AS size FROM runs WHERE is_item AND len(run) = least(n_words, 13)),
phrases AS (
    SELECT text_no, place, run[:size] AS run
    FROM runs JOIN (SELECT DISTINCT size FROM windows) ON size <= len(run) WHERE NOT is_item),
hits AS (
    SELECT text_no, count(DISTINCT hit) AS hit_words, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (SELECT text_no, item_id, unnest(range(place, place + size)) AS hit FROM phrases JOIN windows USING (run))
    GROUP BY text_no)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (text_no) WHERE NOT is_item
