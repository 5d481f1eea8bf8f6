SELECT flag, keyword, moderation_actions,
       row_number() OVER (ORDER BY moderation_actions DESC NULLS LAST, keyword)::INT AS sort_order
FROM ${keyword_totals}
ORDER BY 4
LIMIT 15
