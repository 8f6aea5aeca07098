-- Payment events numbered per user in time order.
SELECT user_id, row_number() OVER (
           PARTITION BY user_id
           ORDER BY occurred_at NULLS FIRST, created_at NULLS FIRST, transaction_id NULLS FIRST, event_position NULLS FIRST, event_type NULLS FIRST
       ) AS event_number, transaction_id, event_position, event_type, occurred_at, created_at
FROM {{q:payment_events}}
