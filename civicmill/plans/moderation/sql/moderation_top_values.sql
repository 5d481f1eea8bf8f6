SELECT column_name,
       row_number() OVER (
           PARTITION BY column_name ORDER BY sum("count") DESC NULLS LAST, column_value NULLS LAST
       )::INT AS sort_order,
       column_value, sum("count")::BIGINT AS moderation_actions
FROM moderation UNPIVOT INCLUDE NULLS (column_value FOR column_name IN (
    platform_name, automated_decision, decision_ground, source_type, decision_account, account_type
))
GROUP BY column_name, column_value
QUALIFY sort_order <= 20
