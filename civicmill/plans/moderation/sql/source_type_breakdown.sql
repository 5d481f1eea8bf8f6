WITH labels(source_type, source_label) AS (
    VALUES ('SOURCE_VOLUNTARY', 'Voluntary detection'),
           ('SOURCE_TYPE_OTHER_NOTIFICATION', 'Other notification'),
           ('SOURCE_ARTICLE_16', 'Article 16 notice'),
           ('SOURCE_TRUSTED_FLAGGER', 'Trusted flagger')
)
SELECT source_type, source_label, sum("count")::BIGINT AS moderation_actions,
       row_number() OVER (ORDER BY sum("count") ASC NULLS LAST, source_type)::INT AS sort_order
FROM moderation JOIN labels USING (source_type)
WHERE application_date BETWEEN DATE '2026-01-01' AND DATE '2026-04-30'
GROUP BY source_type, source_label
