WITH totals AS (
    SELECT platform_name, date_trunc('month', application_date)::DATE AS application_month, flag,
           sum("count")::BIGINT AS moderation_actions
    FROM moderation UNPIVOT (given FOR flag IN (COLUMNS('^keyword_')))
    WHERE given AND (decision_visibility_content_removed OR decision_visibility_content_disabled)
      AND application_date BETWEEN DATE '2024-01-01' AND DATE '2026-04-30' AND "count" > 0 AND platform_name IS NOT NULL
    GROUP BY ALL
)
SELECT platform_name, application_month,
       row_number() OVER (
           PARTITION BY platform_name, application_month ORDER BY moderation_actions DESC, flag
       )::INT AS sort_order,
       flag, moderation_actions
FROM totals
QUALIFY sort_order <= 5
