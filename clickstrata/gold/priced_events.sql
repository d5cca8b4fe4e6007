-- Silver events with their UTC day, and with revenue and price rounded from their shortest decimal form.
SELECT *, timezone('UTC', event_timestamp)::DATE AS event_date,
       try_cast((quantity * unit_price)::VARCHAR AS DECIMAL(18, 2)) AS revenue,
       try_cast(unit_price::VARCHAR AS DECIMAL(18, 2)) AS price,
       coalesce(if(event_type = 'purchase', revenue, 0), 0) AS paid
FROM silver_events
