-- The files and bytes that a filter on the watched products reads and skips.
WITH files AS (
    SELECT *, min_product_id IS NULL OR max_product_id IS NULL
              OR 'PROD_10' BETWEEN min_product_id AND max_product_id
              OR 'PROD_25' BETWEEN min_product_id AND max_product_id
              OR 'PROD_50' BETWEEN min_product_id AND max_product_id AS is_read
    FROM table_files WHERE removed_version IS NULL
)
SELECT table_id, count(*) FILTER (is_read) AS files_read, count(*) FILTER (NOT is_read) AS files_pruned,
       sum(if(is_read, size_bytes, 0))::BIGINT AS bytes_scanned,
       sum(if(NOT is_read, size_bytes, 0))::BIGINT AS bytes_pruned,
       round(files_pruned * 100000 // greatest(count(is_read), 1) * 0.001, 2)::DECIMAL(5, 2) AS pruned_pct
FROM stored_tables LEFT JOIN files USING (table_id)
GROUP BY table_id
