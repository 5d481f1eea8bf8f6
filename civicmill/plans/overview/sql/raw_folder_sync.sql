SELECT folder, path, 'new' AS change, modified_at, n_bytes, sha256,
    CASE WHEN modified_at < DATE '2026-03-01' THEN 1 ELSE 2 END AS load_no
FROM ${raw_folder_import}
