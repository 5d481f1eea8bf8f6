WITH names AS (
    SELECT DISTINCT feedback_url, clicked_at, unnest(file_names) AS file_name, poll FROM download_polls
)
SELECT *
FROM names
SEMI JOIN (FROM download_polls WHERE poll = 0 AND file_names IS NOT NULL) USING (feedback_url, clicked_at)
ANTI JOIN (FROM names WHERE poll = 0) USING (feedback_url, clicked_at, file_name)
ANTI JOIN (FROM names WHERE ends_with(file_name, '.crdownload')) USING (feedback_url, clicked_at, poll)
WHERE poll BETWEEN 1 AND 20 AND ends_with(file_name, '.pdf')
QUALIFY poll = min(poll) OVER (PARTITION BY feedback_url, clicked_at)
