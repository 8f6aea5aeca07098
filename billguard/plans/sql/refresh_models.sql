-- Row counts the stored models hold after a refresh.
SELECT 'build_plans' AS model, count(*) AS row_count FROM {{plans}} a
UNION ALL SELECT 'build_users', count(*) FROM {{users}} b
UNION ALL SELECT 'build_payment_methods', count(*) FROM {{methods}} c
UNION ALL SELECT 'build_subscriptions', count(*) FROM {{subscriptions}} d
UNION ALL SELECT 'build_ledger', count(*) FROM {{ledger}} e
