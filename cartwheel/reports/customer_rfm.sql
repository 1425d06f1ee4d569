-- Each buyer's scores for recency, frequency and spending.
WITH buyers AS (
    SELECT user_id, (max(max(event_time::DATE)) OVER () - max(event_time::DATE))::INT AS recency_days,
        count(DISTINCT event_time) AS order_count,
        coalesce(sum(round(price * 100)::BIGINT) FILTER (price > 0), 0)::BIGINT AS spend_cents
    FROM stored_fact_price f JOIN stored_dim_event e USING (event_id) JOIN stored_dim_user USING (user_sk)
    WHERE event_type = 'purchase' AND event_time IS NOT NULL AND user_id IS NOT NULL
    GROUP BY user_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
