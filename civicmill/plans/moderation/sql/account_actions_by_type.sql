WITH labels(account_type, account_label) AS (
    VALUES ('ACCOUNT_TYPE_BUSINESS', 'Business account'),
           ('ACCOUNT_TYPE_PRIVATE', 'Private account')
)
SELECT account_type, account_label, sum("count")::BIGINT AS moderation_actions,
       100e0 * sum("count") / nullif(sum(sum("count")) OVER (), 0) AS share_percent,
       row_number() OVER (ORDER BY sum("count") DESC NULLS LAST, account_type)::INT AS sort_order
FROM moderation JOIN labels USING (account_type)
WHERE application_date BETWEEN DATE '2026-01-01' AND DATE '2026-04-30'
  AND decision_account IN ('DECISION_ACCOUNT_TERMINATED', 'DECISION_ACCOUNT_SUSPENDED')
GROUP BY account_type, account_label
