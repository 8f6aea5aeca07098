-- Billing dates per current subscription, in UTC, against 2025-01-01.
WITH s AS (
    SELECT *, timezone('UTC', next_renewal_date) AS r, TIMESTAMP '2025-01-01 00:00:00' AS o
    FROM {{subscriptions}} x
)
SELECT
    subscription_id,
    strftime(r, '%Y-%m') AS renewal_month,
    strftime(r, '%H') AS renewal_hour,
    CAST(date_trunc('month', timezone('UTC', start_date)) AS DATE) AS start_month,
    CAST(CAST(r AS DATE) - INTERVAL 18 DAY AS DATE) AS grace_date,
    CAST(CAST(timezone('UTC', start_date) AS DATE) + to_months(number_of_periods_between_payments) AS DATE) AS period_end,
    CASE WHEN r IS NULL THEN NULL
         WHEN day(r) = day(o) OR (CAST(r AS DATE) = last_day(r) AND CAST(o AS DATE) = last_day(o))
              THEN CAST((year(r) * 12 + month(r)) - (year(o) * 12 + month(o)) AS DOUBLE)
         ELSE round((year(r) * 12 + month(r)) - (year(o) * 12 + month(o))
                    + ((day(r) - day(o)) * 86400.0
                       + (epoch(r) - epoch(date_trunc('day', r))) - (epoch(o) - epoch(date_trunc('day', o))))
                      / (31 * 86400.0), 8)
    END AS months_to_renewal,
    CAST(trunc((epoch_us(record_updated) - epoch_us(record_created)) / 3600000000.0) AS BIGINT) AS hours_to_update
FROM s
