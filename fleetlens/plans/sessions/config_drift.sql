-- uses: accepted_sessions, resolve_session_config
WITH pairs AS (
    SELECT session_id, lag(session_id) OVER (
        PARTITION BY namespace, app_name ORDER BY opened_at, session_id
    ) AS previous_session_id
    FROM accepted_sessions
    QUALIFY previous_session_id IS NOT NULL
), earlier AS (
    SELECT pairs.*, conf_key, conf_value AS old_value, true AS had
    FROM pairs JOIN resolve_session_config c ON c.session_id = previous_session_id
), later AS (
    SELECT pairs.*, conf_key, conf_value AS new_value, true AS has
    FROM pairs JOIN resolve_session_config USING (session_id)
)
SELECT session_id, conf_key, previous_session_id,
    CASE WHEN had IS NULL THEN 'ADDED' WHEN has IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change,
    old_value, new_value
FROM earlier FULL JOIN later USING (session_id, previous_session_id, conf_key)
WHERE (had IS NULL OR has IS NULL OR old_value IS DISTINCT FROM new_value)
    AND conf_key NOT IN ('spark.driver.host', 'spark.kubernetes.executor.podTemplateFile')
