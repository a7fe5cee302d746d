-- uses: checked_submissions
WITH roles AS (
    SELECT *, unnest(['driver', 'executor']) AS role FROM checked_submissions WHERE is_valid
), system_labels AS (
    SELECT submission_id, role,
        unnest(['application_name', 'namespace', 'spark-role']) AS label_key,
        unnest([application_name, namespace, role]) AS system_value
    FROM roles
), given_labels AS (
    SELECT submission_id, role, entry.key AS label_key, coalesce(entry.value, 'None') AS user_value
    FROM (SELECT *, unnest(map_entries(user_labels)) AS entry FROM roles WHERE role = 'driver')
)
SELECT submission_id, role, label_key, coalesce(user_value, system_value) AS label_value,
    CASE WHEN user_value IS NULL THEN 'SYSTEM' WHEN system_value IS NULL THEN 'USER'
        ELSE 'OVERRIDE' END AS origin
FROM system_labels FULL JOIN given_labels USING (submission_id, role, label_key)
