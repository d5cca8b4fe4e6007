-- The user attributes in rescued data, each under its mask.
WITH dim_users AS (
    SELECT *, text AS full_name, text AS email, text AS credit_card_num, text AS ip_address
    FROM (${bronze/rescued_fields}) WHERE is_string
)
SELECT _source_file, id, event_id, field_name,
       CASE lower(field_name) WHEN 'full_name' THEN full_name WHEN 'email' THEN email
            WHEN 'credit_card_num' THEN credit_card_num WHEN 'ip_address' THEN ip_address END AS masked_value
FROM (${privacy/masked_users})
WHERE masked_value IS NOT NULL
