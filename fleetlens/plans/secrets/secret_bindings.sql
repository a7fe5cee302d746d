WITH lists AS (
    SELECT DISTINCT submission_id, unnest(['driver', 'executor']) AS role,
        string_split(secrets_csv, ',') AS names
    FROM submissions
    WHERE secrets_csv <> ''
)
SELECT submission_id, role, unnest(range(len(names)))::INTEGER AS pos, unnest(names) AS secret_name
FROM lists
