WITH used AS (
    SELECT *, sum("count") OVER (PARTITION BY platform_name) AS platform_total, sum("count") OVER () AS total
    FROM moderation
    WHERE (decision_visibility_content_removed OR decision_visibility_content_disabled)
      AND application_date BETWEEN DATE '2026-01-01' AND DATE '2026-04-30' AND "count" > 0 AND platform_name IS NOT NULL
)
SELECT platform_name, flag, sum("count")::BIGINT AS moderation_actions, sum("count") / platform_total AS share,
       share / (sum(sum("count")) OVER (PARTITION BY flag) / total) AS lift
FROM used UNPIVOT (given FOR flag IN (COLUMNS('^statement_category_')))
WHERE given
GROUP BY platform_name, flag, platform_total, total
