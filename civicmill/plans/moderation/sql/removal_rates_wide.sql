SELECT application_month,
       coalesce(sum(actions_per_million_users) FILTER (platform = 'Facebook'), 0) AS facebook,
       coalesce(sum(actions_per_million_users) FILTER (platform = 'LinkedIn'), 0) AS linkedin,
       coalesce(sum(actions_per_million_users) FILTER (platform = 'YouTube'), 0) AS youtube,
       coalesce(sum(actions_per_million_users) FILTER (platform = 'TikTok'), 0) AS tiktok,
       coalesce(sum(actions_per_million_users) FILTER (platform = 'Instagram'), 0) AS instagram,
       coalesce(sum(actions_per_million_users) FILTER (platform = 'Snapchat'), 0) AS snapchat
FROM ${removals_by_month}
GROUP BY application_month
