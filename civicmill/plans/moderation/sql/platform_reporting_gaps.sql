WITH deliveries AS (
    SELECT *, lead(created_at) OVER (PARTITION BY platform_name ORDER BY created_at) AS next_day
    FROM (SELECT DISTINCT platform_name, created_at FROM moderation WHERE platform_name IS NOT NULL)
), silences AS (
    SELECT platform_name, created_at + 1 AS gap_start,
           coalesce(next_day - 1, (SELECT max(created_at) FROM moderation)) AS gap_end, next_day IS NULL AS ongoing
    FROM deliveries
)
SELECT platform_name, gap_start, gap_end, (gap_end - gap_start + 1)::INT AS gap_days, ongoing
FROM silences
WHERE gap_days >= 7
