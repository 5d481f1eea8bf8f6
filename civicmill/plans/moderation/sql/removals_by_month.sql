WITH platforms(place, platform, users) AS (
    -- The reported platforms in matching order, with their monthly users.
    VALUES (1, 'Facebook', 259e6), (2, 'LinkedIn', 45.2e6), (3, 'YouTube', 416.6e6),
           (4, 'TikTok', 135.9e6), (5, 'Instagram', 259e6), (6, 'Snapchat', 102e6)
), spellings AS (
    SELECT platform_name, arg_min(platform, place) AS platform, arg_min(users, place) AS users
    FROM (SELECT DISTINCT platform_name FROM moderation)
    JOIN platforms ON contains(lower(platform_name), lower(platform))
    GROUP BY platform_name
), totals AS (
    SELECT date_trunc('month', application_date)::DATE AS application_month, platform,
           sum("count")::BIGINT AS moderation_actions,
           sum("count") / any_value(users) * 1e6 AS actions_per_million_users
    FROM moderation JOIN spellings USING (platform_name)
    WHERE (decision_visibility_content_removed OR decision_visibility_content_disabled)
      AND application_date BETWEEN DATE '2024-01-01' AND DATE '2026-04-30'
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY application_month, platform)::INT AS sort_order FROM totals
