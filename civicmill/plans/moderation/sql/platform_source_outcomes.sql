SELECT platform_name, source_type, sum("count")::BIGINT AS moderation_actions,
       sum(if(decision_visibility_content_removed OR decision_visibility_content_disabled, "count", 0))
           / moderation_actions AS removed_share,
       sum(if(decision_ground = 'DECISION_GROUND_ILLEGAL_CONTENT', "count", 0)) / moderation_actions AS illegal_share,
       sum(if(automated_decision = 'AUTOMATED_DECISION_FULLY', "count", 0))
           / moderation_actions AS fully_automated_share,
       moderation_actions / sum(moderation_actions) OVER (PARTITION BY platform_name) AS platform_share
FROM moderation
WHERE application_date BETWEEN DATE '2026-01-01' AND DATE '2026-04-30' AND "count" > 0 AND platform_name IS NOT NULL
  AND source_type IN ('SOURCE_VOLUNTARY', 'SOURCE_TYPE_OTHER_NOTIFICATION', 'SOURCE_ARTICLE_16', 'SOURCE_TRUSTED_FLAGGER')
GROUP BY platform_name, source_type
