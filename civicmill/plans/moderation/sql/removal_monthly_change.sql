WITH months AS (
    SELECT platform_name, date_trunc('month', application_date)::DATE AS application_month, sum("count") AS total
    FROM moderation
    WHERE (decision_visibility_content_removed OR decision_visibility_content_disabled)
      AND application_date BETWEEN DATE '2024-01-01' AND DATE '2026-04-30' AND "count" > 0 AND platform_name IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT platform_name,
           unnest(generate_series(DATE '2024-01-01', DATE '2026-04-01', INTERVAL 1 MONTH))::DATE AS application_month
    FROM (SELECT DISTINCT platform_name FROM months)
), series AS (
    SELECT platform_name, application_month, coalesce(total, 0)::BIGINT AS moderation_actions
    FROM calendar LEFT JOIN months USING (platform_name, application_month)
)
SELECT *, (sum(moderation_actions) OVER in_order)::BIGINT AS running_total,
       moderation_actions / nullif(lag(moderation_actions, 1) OVER in_order, 0) - 1 AS month_change,
       moderation_actions / nullif(lag(moderation_actions, 12) OVER in_order, 0) - 1 AS year_change
FROM series
WINDOW in_order AS (PARTITION BY platform_name ORDER BY application_month)
