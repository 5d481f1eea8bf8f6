SELECT row_number() OVER (
           ORDER BY "count" DESC NULLS LAST, application_date NULLS LAST, platform_name NULLS LAST, created_at
       )::INT AS sort_order,
       platform_name, application_date, created_at, "count" AS moderation_actions
FROM moderation
QUALIFY sort_order <= 5
