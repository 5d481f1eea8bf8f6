WITH months AS (
    SELECT platform_name, date_trunc('month', application_date)::DATE AS application_month, sum("count") AS total
    FROM moderation
    WHERE (decision_visibility_content_removed OR decision_visibility_content_disabled)
      AND application_date BETWEEN DATE '2024-01-01' AND DATE '2026-04-30' AND "count" > 0 AND platform_name IS NOT NULL
    GROUP BY ALL
), fitted AS (
    SELECT platform_name, count(*)::INT AS n_months, regr_intercept(y, x) AS a, regr_slope(y, x) AS b
    FROM (SELECT *, date_diff('month', DATE '2024-01-01', application_month) AS x, ln(total) AS y FROM months)
    GROUP BY platform_name
    HAVING count(*) >= 6
)
SELECT platform_name, (DATE '2024-01-01' + to_months(x))::DATE AS forecast_month, n_months,
       exp(b) AS monthly_factor, exp(a + b * x) AS forecast_actions
FROM (SELECT *, unnest([28, 29, 30]) AS x FROM fitted)
