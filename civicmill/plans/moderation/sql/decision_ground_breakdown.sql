WITH labels(decision_ground, reason_label) AS (
    VALUES ('DECISION_GROUND_INCOMPATIBLE_CONTENT', 'Incompatible content'),
           ('DECISION_GROUND_ILLEGAL_CONTENT', 'Illegal content')
)
SELECT decision_ground, reason_label, sum("count")::BIGINT AS moderation_actions,
       row_number() OVER (ORDER BY sum("count") DESC NULLS LAST, decision_ground)::INT AS sort_order
FROM moderation JOIN labels USING (decision_ground)
WHERE application_date BETWEEN DATE '2026-01-01' AND DATE '2026-04-30'
GROUP BY decision_ground, reason_label
