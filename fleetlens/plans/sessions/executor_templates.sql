-- uses: accepted_sessions
SELECT session_id,
    'application_name=' || app_name || ',namespace=' || namespace || ',spark-role=executor'
        AS labels,
    coalesce(string_split(nullif(secrets_csv, ''), ','), []) AS env_from,
    'dedicated=spark' AS node_selector
FROM accepted_sessions
