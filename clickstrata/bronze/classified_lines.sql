-- Landed lines; `object` is the line if it is one JSON object, else null.
SELECT *, trim(raw_line, ' ') = '' AS is_blank,
       CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{') THEN raw_line END AS object
FROM landing_lines
