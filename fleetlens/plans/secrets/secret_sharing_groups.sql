-- uses: checked_submissions, secret_references
WITH RECURSIVE uses AS (
    SELECT DISTINCT namespace, application_name AS member, secret_name
    FROM secret_references
    WHERE secret_name <> ''
), reached (namespace, application_name, is_secret, node) AS (
    SELECT DISTINCT namespace, application_name, false, application_name
    FROM checked_submissions
    WHERE is_valid
    UNION
    SELECT namespace, application_name, NOT is_secret, neighbour
    FROM reached JOIN (
        SELECT namespace, false AS is_secret, member AS node, secret_name AS neighbour FROM uses
        UNION ALL
        SELECT namespace, true, secret_name, member FROM uses
    ) USING (namespace, is_secret, node)
)
SELECT namespace, application_name, min(node) FILTER (NOT is_secret) AS group_name,
    count(*) FILTER (NOT is_secret) AS group_size, count(*) FILTER (is_secret) AS group_secrets
FROM reached
GROUP BY ALL
