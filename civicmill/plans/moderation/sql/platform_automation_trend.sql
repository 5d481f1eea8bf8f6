WITH months AS (
    SELECT platform_name, date_trunc('month', application_date)::DATE AS application_month,
           sum("count")::BIGINT AS moderation_actions,
           sum(if(automated_decision = 'AUTOMATED_DECISION_FULLY', "count", 0))::BIGINT AS fully_actions
    FROM moderation
    WHERE application_date BETWEEN DATE '2024-01-01' AND DATE '2026-04-30' AND "count" > 0 AND platform_name IS NOT NULL
      AND automated_decision IN (
          'AUTOMATED_DECISION_FULLY', 'AUTOMATED_DECISION_PARTIALLY', 'AUTOMATED_DECISION_NOT_AUTOMATED'
      )
    GROUP BY ALL
)
SELECT *, fully_actions / moderation_actions AS fully_share,
       sum(fully_actions) OVER rolling / sum(moderation_actions) OVER rolling AS rolling_share
FROM months
WINDOW rolling AS (PARTITION BY platform_name ORDER BY application_month RANGE INTERVAL 2 MONTHS PRECEDING)
