SELECT created_at,
       CASE WHEN created_at >= DATE '2026-05-10' THEN 3 WHEN created_at >= DATE '2026-05-01' THEN 2 ELSE 1 END AS pull_no,
       count(*) AS n_rows, coalesce(sum("count"), 0)::BIGINT AS moderation_actions
FROM moderation
GROUP BY created_at
