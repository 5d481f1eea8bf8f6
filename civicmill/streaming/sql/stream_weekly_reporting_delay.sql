SELECT platform_name, date_trunc('week', application_date)::DATE AS week_start,
       sum(if(delay > 7, 0, "count"))::BIGINT AS timely_actions, sum(if(delay > 7, "count", 0))::BIGINT AS late_actions,
       max(delay)::INT AS max_delay_days
FROM (SELECT *, created_at - application_date AS delay FROM moderation)
WHERE "count" > 0 AND platform_name IS NOT NULL AND application_date IS NOT NULL
GROUP BY ALL
