WITH attempts AS (
    SELECT feedback_url, clicked_at, count(DISTINCT poll)::INT AS n_polls, max(poll) AS last_poll,
           count(file_names) FILTER (poll = 0) AS baselines
    FROM download_polls
    GROUP BY ALL
), completed AS (
    SELECT feedback_url, clicked_at, min(poll) AS completed_poll, min(file_name) AS file_name
    FROM ${completed_downloads}
    GROUP BY ALL
)
SELECT feedback_url, clicked_at,
       CASE WHEN baselines = 0 THEN 'no_baseline' WHEN file_name IS NOT NULL THEN 'completed'
            WHEN last_poll >= 20 THEN 'timed_out' ELSE 'pending' END AS outcome,
       n_polls, completed_poll, file_name
FROM attempts LEFT JOIN completed USING (feedback_url, clicked_at)
