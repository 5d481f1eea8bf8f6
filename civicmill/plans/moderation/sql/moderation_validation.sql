WITH counted AS (
    SELECT *, list_sum([*COLUMNS('^statement_category_')]::INT[]) AS n_categories,
           list_sum([*COLUMNS('^keyword_')]::INT[]) AS n_keywords
    FROM moderation
), checked AS (
    SELECT platform_name, "count", list_distinct([
        if("count" IS NULL OR "count" < 1, 'count', NULL),
        if(coalesce(platform_name, '') = '', 'platform', NULL),
        if(content_date IS NULL OR application_date IS NULL OR content_date > application_date, 'dates', NULL),
        if(n_categories IS DISTINCT FROM 1, 'category', NULL),
        if(n_keywords > 2, 'keywords', NULL),
        if(automated_decision NOT IN (
                'AUTOMATED_DECISION_FULLY', 'AUTOMATED_DECISION_PARTIALLY', 'AUTOMATED_DECISION_NOT_AUTOMATED'
            )
            OR decision_ground NOT IN (
                'DECISION_GROUND_INCOMPATIBLE_CONTENT', 'DECISION_GROUND_ILLEGAL_CONTENT'
            )
            OR source_type NOT IN (
                'SOURCE_VOLUNTARY', 'SOURCE_TYPE_OTHER_NOTIFICATION', 'SOURCE_ARTICLE_16', 'SOURCE_TRUSTED_FLAGGER'
            )
            OR decision_account NOT IN ('DECISION_ACCOUNT_TERMINATED', 'DECISION_ACCOUNT_SUSPENDED')
            OR account_type NOT IN ('ACCOUNT_TYPE_BUSINESS', 'ACCOUNT_TYPE_PRIVATE'), 'code', NULL)
    ]) AS broken
    FROM counted
)
SELECT platform_name, rule, count(*) AS n_rows, coalesce(sum("count"), 0)::BIGINT AS moderation_actions
FROM (SELECT *, unnest(if(broken = [], ['valid'], broken)) AS rule FROM checked)
GROUP BY ALL
