-- The days on which a product's views lie more than three deviations above its previous two weeks.
WITH events AS (${gold/priced_events}),
     daily AS (
         SELECT product_id, event_date, count(*) AS view_count FROM events WHERE event_type = 'view' GROUP BY ALL
     ),
     baselines AS (
         SELECT today.*, coalesce(sum(earlier.view_count), 0) AS total,
                14 * coalesce(sum(earlier.view_count * earlier.view_count), 0) - total * total AS spread
         FROM daily AS today
         LEFT JOIN daily AS earlier
           ON earlier.product_id = today.product_id AND today.event_date - earlier.event_date BETWEEN 1 AND 14
         GROUP BY today.product_id, today.event_date, today.view_count
     )
SELECT product_id, event_date, view_count, total / 14 AS baseline_mean, sqrt(spread) / 14 AS baseline_stddev
FROM baselines
WHERE event_date >= (SELECT min(event_date) + 14 FROM events) AND view_count >= 5 AND 14 * view_count > total
  AND (14 * view_count - total) * (14 * view_count - total) > 9 * spread
