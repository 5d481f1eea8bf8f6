WITH labels(automated_decision, automation_label) AS (
    VALUES ('AUTOMATED_DECISION_FULLY', 'Fully automated'),
           ('AUTOMATED_DECISION_PARTIALLY', 'Partially automated'),
           ('AUTOMATED_DECISION_NOT_AUTOMATED', 'Not automated')
)
SELECT automated_decision, automation_label, sum("count")::BIGINT AS moderation_actions,
       row_number() OVER (ORDER BY sum("count") DESC NULLS LAST, automated_decision)::INT AS sort_order
FROM moderation JOIN labels USING (automated_decision)
WHERE application_date BETWEEN DATE '2026-01-01' AND DATE '2026-04-30'
GROUP BY automated_decision, automation_label
