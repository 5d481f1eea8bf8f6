WITH used AS MATERIALIZED (
    SELECT *, row_number() OVER () AS fact
    FROM moderation
    WHERE (decision_visibility_content_removed OR decision_visibility_content_disabled) AND "count" > 0
), keywords AS (
    SELECT fact, flag, "count", sum("count") OVER (PARTITION BY flag) AS total
    FROM used UNPIVOT (given FOR flag IN (COLUMNS('^keyword_')))
    WHERE given
)
SELECT a.flag AS flag_a, b.flag AS flag_b, sum(a."count")::BIGINT AS moderation_actions,
       sum(a."count") / (a.total + b.total - sum(a."count")) AS overlap
FROM keywords a JOIN keywords b ON a.fact = b.fact AND a.flag < b.flag
GROUP BY a.flag, b.flag, a.total, b.total
