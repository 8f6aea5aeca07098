-- One rate per date, base and target from the landed rate documents; the latest landing wins, then the greatest path.
WITH docs AS (
    SELECT path, landedAt, try_cast(content AS JSON) AS j
    FROM landed_files
    WHERE regexp_matches(path, '^landing/fx/[^/]+/rates_[^/]*\.json$')
), good AS (
    SELECT path, landedAt, j->>'base' AS base, try_strptime(j->>'date', '%Y-%m-%d')::DATE AS rate_date,
           try_cast(j->'rates' AS MAP(VARCHAR, DOUBLE)) AS rates
    FROM docs WHERE j IS NOT NULL
), cands AS (
    SELECT rate_date, base, unnest(map_keys(rates)) AS target, unnest(map_values(rates)) AS rate, path, landedAt
    FROM good WHERE base IS NOT NULL AND rate_date IS NOT NULL
)
SELECT rate_date, base, target, rate, path AS source_path FROM cands
WHERE rate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rate_date, base, target ORDER BY landedAt DESC, path DESC) = 1
