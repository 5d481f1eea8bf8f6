WITH labels(name, statement_category) AS (
    -- The display label of each category.
    VALUES ('animal_welfare', 'Animal welfare'),
           ('data_protection_and_privacy_violations', 'Data protection & privacy'),
           ('illegal_or_harmful_speech', 'Illegal or harmful speech'),
           ('intellectual_property_infringements', 'IP infringements'),
           ('negative_effects_on_civic_discourse', 'Civic discourse / elections'),
           ('non_consensual_behaviour', 'Non-consensual behaviour'),
           ('pornography_or_sexualized_content', 'Pornography / sexualized content'),
           ('protection_of_minors', 'Protection of minors'),
           ('risk_for_public_security', 'Risk for public security'),
           ('scams_and_fraud', 'Scams and fraud'),
           ('self_harm', 'Self-harm'),
           ('scope_of_platform_service', 'Scope of platform service'),
           ('unsafe_and_illegal_products', 'Unsafe / illegal products'),
           ('violence', 'Violence')
), wide AS (
    SELECT sum(if(COLUMNS('^statement_category_'), "count", 0))::BIGINT
    FROM moderation
    WHERE (decision_visibility_content_removed OR decision_visibility_content_disabled)
      AND application_date BETWEEN DATE '2026-01-01' AND DATE '2026-04-30'
), totals AS (
    SELECT * FROM wide UNPIVOT INCLUDE NULLS (moderation_actions FOR flag IN (COLUMNS(*)))
)
SELECT flag, statement_category, moderation_actions,
       row_number() OVER (ORDER BY moderation_actions NULLS LAST, statement_category)::INT AS sort_order
FROM totals JOIN labels ON flag = 'statement_category_' || name
