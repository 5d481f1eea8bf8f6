WITH files AS (
    SELECT 'debates' AS folder, path, modified_at, content FROM debate_files
    UNION ALL SELECT 'attachments', path, modified_at, content FROM attachment_files
)
SELECT folder, path, modified_at, octet_length(content) AS n_bytes, sha256(content) AS sha256,
    CASE WHEN octet_length(content) > 0
        THEN nullif(first_value(path) OVER (PARTITION BY folder, content ORDER BY modified_at, path), path)
    END AS copy_of
FROM files
WHERE content IS NOT NULL
