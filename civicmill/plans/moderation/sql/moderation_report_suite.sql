SELECT report, sort_order, item, application_month, moderation_actions
FROM (
    SELECT 'removals_by_platform' AS report, platform AS item, * FROM ${removals_by_platform}
    UNION ALL BY NAME
    SELECT 'removals_by_month' AS report, platform AS item, * FROM ${removals_by_month}
    UNION ALL BY NAME
    SELECT 'automation_breakdown' AS report, automated_decision AS item, * FROM ${automation_breakdown}
    UNION ALL BY NAME
    SELECT 'decision_ground_breakdown' AS report, decision_ground AS item, * FROM ${decision_ground_breakdown}
    UNION ALL BY NAME
    SELECT 'category_totals' AS report, statement_category AS item, * FROM ${category_totals}
    UNION ALL BY NAME
    SELECT 'keyword_totals' AS report, keyword AS item, * FROM ${keyword_totals}
    UNION ALL BY NAME
    SELECT 'top_keywords' AS report, keyword AS item, * FROM ${top_keywords}
    UNION ALL BY NAME
    SELECT 'source_type_breakdown' AS report, source_type AS item, * FROM ${source_type_breakdown}
    UNION ALL BY NAME
    SELECT 'product_removals_by_month' AS report, * FROM ${product_removals_by_month}
    UNION ALL BY NAME
    SELECT 'account_actions_by_type' AS report, account_type AS item, * FROM ${account_actions_by_type}
)
