WITH wordings(name, wording) AS (
    -- The display labels that are not just the keyword's name written as a phrase.
    VALUES ('age_specific_restrictions_minors', 'Age restrictions: minors'),
           ('age_specific_restrictions', 'Age restrictions'),
           ('content_promoting_eating_disorders', 'Eating disorders'),
           ('gender_based_violence', 'Gender-based violence'),
           ('goods_services_not_permitted', 'Goods/services not permitted'),
           ('grooming_sexual_enticement_minors', 'Grooming / sexual enticement of minors'),
           ('image_based_sexual_abuse', 'Image-based sexual abuse'),
           ('impersonation_account_hijacking', 'Impersonation / account hijacking'),
           ('incitement_violence_hatred', 'Incitement to violence / hatred'),
           ('insufficient_information_traders', 'Insufficient trader information'),
           ('non_consensual_image_sharing', 'Non-consensual image sharing'),
           ('non_consensual_items_deepfake', 'Non-consensual deepfake items'),
           ('online_bullying_intimidation', 'Online bullying / intimidation'),
           ('regulated_goods_services', 'Regulated goods/services'),
           ('risk_environmental_damage', 'Environmental damage risk'),
           ('risk_public_health', 'Public health risk'),
           ('self_mutilation', 'Self-mutilation'),
           ('unlawful_sale_animals', 'Unlawful sale of animals')
), wide AS (
    SELECT sum(if(COLUMNS('^keyword_'), "count", 0))::BIGINT
    FROM moderation
    WHERE (decision_visibility_content_removed OR decision_visibility_content_disabled)
      AND application_date BETWEEN DATE '2026-01-01' AND DATE '2026-04-30'
), totals AS (
    SELECT * FROM wide UNPIVOT INCLUDE NULLS (moderation_actions FOR flag IN (COLUMNS(*)))
), labelled AS (
    SELECT flag, coalesce(wording, upper(flag[9]) || replace(flag[10:], '_', ' ')) AS keyword, moderation_actions
    FROM totals LEFT JOIN wordings ON flag = 'keyword_' || name
)
SELECT *, row_number() OVER (ORDER BY moderation_actions NULLS LAST, keyword)::INT AS sort_order FROM labelled
