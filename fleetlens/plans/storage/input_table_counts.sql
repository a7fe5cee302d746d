WITH counts (table_name, row_count, key_count) AS (
    SELECT 'submissions', count(*), count(DISTINCT submission_id) FROM submissions
    UNION ALL
    SELECT 'supplied_args', count(*), count(DISTINCT (submission_id, pos)) FROM supplied_args
    UNION ALL
    SELECT 'observations', count(*), count(DISTINCT (run_id, seq)) FROM observations
    UNION ALL
    SELECT 'attempts', count(*), count(DISTINCT (call_id, attempt)) FROM attempts
    UNION ALL
    SELECT 'spark_sessions', count(*), count(DISTINCT session_id) FROM spark_sessions
    UNION ALL
    SELECT 'conf_defaults', count(*), count(DISTINCT conf_key) FROM conf_defaults
    UNION ALL
    SELECT 'pods', count(*), count(DISTINCT pod_id) FROM pods
    UNION ALL
    SELECT 'pod_changes', count(*), count(DISTINCT change_id) FROM pod_changes
    UNION ALL
    SELECT 'secret_catalog', count(*), count(DISTINCT secret_id) FROM secret_catalog
    UNION ALL
    SELECT 'job_classes', count(*), count(DISTINCT job_class) FROM job_classes
    UNION ALL
    SELECT 'arg_declarations', count(*), count(DISTINCT (job_class, depth, name))
    FROM arg_declarations
)
SELECT *, row_count - key_count AS repeated_rows FROM counts
