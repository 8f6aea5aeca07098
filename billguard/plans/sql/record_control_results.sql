-- Rows each stored control appends in one run.
SELECT 'duplicate_charges_detail' AS control, count(*) AS rows_appended FROM {{q:duplicate_charges_detail}} a
UNION ALL SELECT 'duplicate_subscriptions', count(*) FROM {{q:duplicate_subscriptions}} b
UNION ALL SELECT 'unbilled_subscriptions', count(*) FROM {{q:unbilled_subscriptions}} c
UNION ALL SELECT 'overbilled_charges', count(*) FROM {{q:overbilled_charges}} d
UNION ALL SELECT 'addons_on_terminated_base', count(*) FROM {{q:addons_on_terminated_base}} e
UNION ALL SELECT 'addons_without_base', count(*) FROM {{q:addons_without_base}} f
UNION ALL SELECT 'renewal_date_check', count(*) FROM {{q:renewal_date_check}} g
UNION ALL SELECT 'partner_addon_refunds', count(*) FROM {{q:partner_addon_refunds}} h
