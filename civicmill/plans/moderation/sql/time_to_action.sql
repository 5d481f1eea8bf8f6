WITH timed AS (
    SELECT platform_name, source_type, "count", (application_date - content_date)::INT AS delay
    FROM moderation
    WHERE (decision_visibility_content_removed OR decision_visibility_content_disabled)
      AND "count" > 0 AND content_date <= application_date
), ranked AS (
    SELECT *, sum("count") OVER (PARTITION BY platform_name, source_type ORDER BY delay) AS reached,
           sum("count") OVER (PARTITION BY platform_name, source_type) AS total
    FROM timed
)
SELECT platform_name, source_type, sum("count")::BIGINT AS moderation_actions,
       sum(delay * "count") / sum("count") AS mean_days,
       min(delay) FILTER (2 * reached >= total) AS median_days,
       min(delay) FILTER (10 * reached >= 9 * total) AS p90_days,
       sum(if(delay = 0, "count", 0)) / sum("count") AS same_day_share
FROM ranked
GROUP BY ALL
