-- Each product's five nearest by the Jaccard similarity of the sessions that viewed them.
WITH visits AS (
         SELECT *, count(*) OVER (PARTITION BY product_id) AS audience
         FROM (SELECT DISTINCT user_id, session_id, product_id
               FROM silver_events WHERE event_type = 'view' AND session_id IS NOT NULL)
     ),
     pairs AS (
         SELECT own.product_id, other.product_id AS other_product_id, count(*) AS shared_sessions,
                count(*) / (own.audience + other.audience - count(*)) AS similarity
         FROM visits AS own JOIN visits AS other USING (user_id, session_id)
         WHERE own.product_id <> other.product_id
         GROUP BY own.product_id, own.audience, other.product_id, other.audience
     )
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, shared_sessions DESC, other_product_id)
           ::INTEGER AS neighbor_rank,
       other_product_id, shared_sessions, similarity
FROM pairs
QUALIFY neighbor_rank <= 5
