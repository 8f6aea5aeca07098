-- Live direct monthly or yearly subscriptions renewing further out than one billing frequency, or undated.
WITH a AS (
    SELECT *, timezone('UTC', next_renewal_date) AS r, TIMESTAMP '2025-01-01 00:00:00' AS o
    FROM {{active}} x
    WHERE channel = 'Direct' AND payment_period IN ('MONTH', 'YEAR')
), m AS (
    SELECT *,
        CASE WHEN r IS NULL THEN NULL
             WHEN day(r) = day(o) OR (CAST(r AS DATE) = last_day(r) AND CAST(o AS DATE) = last_day(o))
                  THEN CAST((year(r) * 12 + month(r)) - (year(o) * 12 + month(o)) AS DOUBLE)
             ELSE round((year(r) * 12 + month(r)) - (year(o) * 12 + month(o))
                        + ((day(r) - day(o)) * 86400.0
                           + (epoch(r) - epoch(date_trunc('day', r))) - (epoch(o) - epoch(date_trunc('day', o))))
                          / (31 * 86400.0), 8)
        END AS next_renewal_check
    FROM a
)
SELECT subscription_id, user_id, region, payment_period, number_of_periods_between_payments, start_date,
       next_renewal_date, next_renewal_check
FROM m
WHERE next_renewal_check > CASE WHEN payment_period = 'YEAR' THEN number_of_periods_between_payments * 12
                                ELSE number_of_periods_between_payments END
   OR next_renewal_date IS NULL OR number_of_periods_between_payments IS NULL
