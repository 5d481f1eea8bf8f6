WITH days AS (
    SELECT platform_name, application_date, sum("count")::BIGINT AS moderation_actions
    FROM moderation
    WHERE (decision_visibility_content_removed OR decision_visibility_content_disabled)
      AND "count" > 0 AND platform_name IS NOT NULL AND application_date IS NOT NULL
    GROUP BY ALL
)
SELECT today.platform_name, today.application_date, today.moderation_actions, count(*)::INT AS baseline_days,
       sum(earlier.moderation_actions) / count(*) AS baseline, today.moderation_actions / baseline AS ratio
FROM days today
JOIN days earlier ON earlier.platform_name = today.platform_name
    AND earlier.application_date BETWEEN today.application_date - 28 AND today.application_date - 1
GROUP BY today.platform_name, today.application_date, today.moderation_actions
HAVING count(*) >= 7 AND today.moderation_actions * count(*) > 5 * sum(earlier.moderation_actions)
