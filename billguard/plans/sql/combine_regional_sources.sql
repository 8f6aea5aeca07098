-- The regional user feeds unwrapped, tagged with their region, tenant and market filled from the headers.
SELECT coalesce(tenant, kafkaHeaders.tenant) AS tenant, coalesce(market, kafkaHeaders.homeMarket) AS market,
       sourceRegion AS region, record.user.userId AS userId, record.user.email AS email,
       record.user.anonymous AS anonymous, record.user.testUser AS testUser,
       record.user.registeredTimestamp AS registeredTimestamp, record.user.lastLoginTimestamp AS lastLoginTimestamp
FROM user_records
WHERE record IS NOT NULL AND sourceRegion IN ('AMER', 'LATAM', 'EMEA', 'APAC')
