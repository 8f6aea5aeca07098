-- Active EMEA direct subscriptions held by marker accounts or started at or before their wave's launch.
WITH markers AS (
    SELECT DISTINCT record.user.userId AS user_id FROM user_records
    WHERE record IS NOT NULL AND record.user.userId IS NOT NULL AND sourceRegion IN ('AMER', 'LATAM', 'EMEA', 'APAC')
      AND contains(lower(record.user.email), 'qa.tester')
)
SELECT DISTINCT subscription_id, user_id, launch_wave, start_date, product_name
FROM {{active}} a
WHERE region = 'EMEA' AND status = 'ACTIVE' AND channel = 'Direct'
  AND (subscribed_in_site IS NULL OR subscribed_in_site <> 'LEGACY_SITE')
  AND (user_id IN (SELECT user_id FROM markers)
       OR start_date <= CASE WHEN launch_wave = 'WAVE 2' THEN TIMESTAMPTZ '2024-06-11 00:00:00+00'
                             WHEN launch_wave IS NULL THEN TIMESTAMPTZ '2024-05-20 23:00:00+00' END)
