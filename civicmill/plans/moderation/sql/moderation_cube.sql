SELECT grouping(platform_name, application_month, decision_ground, automated_decision)::INT AS rollup_mask,
       platform_name, application_month, decision_ground, automated_decision, count(*) AS n_rows,
       coalesce(sum("count"), 0)::BIGINT AS moderation_actions,
       coalesce(
           sum("count") FILTER (decision_visibility_content_removed OR decision_visibility_content_disabled), 0
       )::BIGINT AS removal_actions
FROM (SELECT *, date_trunc('month', application_date)::DATE AS application_month FROM moderation)
GROUP BY CUBE (platform_name, application_month, decision_ground, automated_decision)
HAVING count(*) > 0
