WITH totals AS (
    SELECT date_trunc('month', application_date)::DATE AS application_month, sum("count")::BIGINT AS moderation_actions
    FROM moderation
    WHERE (decision_visibility_content_removed OR decision_visibility_content_disabled) AND content_type_product
      AND application_date BETWEEN DATE '2024-01-01' AND DATE '2026-04-30'
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY application_month)::INT AS sort_order FROM totals
