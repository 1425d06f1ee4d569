-- Journeys that view, then cart, then purchase, by the day they start.
WITH steps AS (
    SELECT row(user_id, user_session, product_id) AS journey, event_type, event_time
    FROM landed_events
    WHERE user_id IS NOT NULL AND user_session IS NOT NULL AND event_time IS NOT NULL AND product_id IS NOT NULL
), viewed AS (
    SELECT journey, min(event_time) AS viewed_at FROM steps WHERE event_type = 'view' GROUP BY journey
), carted AS (
    SELECT journey, min(event_time) AS carted_at
    FROM steps JOIN viewed USING (journey)
    WHERE event_type = 'cart' AND event_time >= viewed_at
    GROUP BY journey
), purchased AS (
    SELECT journey, min(event_time) AS purchased_at
    FROM steps JOIN carted USING (journey)
    WHERE event_type = 'purchase' AND event_time >= carted_at
    GROUP BY journey
)
SELECT viewed_at::DATE AS view_date, count(*) AS viewed, count(carted_at) AS carted, count(purchased_at) AS purchased
FROM viewed LEFT JOIN carted USING (journey) LEFT JOIN purchased USING (journey)
GROUP BY ALL
