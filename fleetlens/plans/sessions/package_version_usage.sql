-- uses: accepted_sessions, resolve_session_config
WITH pieces AS (
    SELECT DISTINCT session_id,
        string_split(trim(unnest(string_split(conf_value, ',')), ' '), ':') AS fields
    FROM resolve_session_config
    WHERE conf_key = 'spark.jars.packages'
), loaded AS (
    SELECT session_id, fields[1] || ':' || fields[2] AS package, fields[3] AS version
    FROM pieces
    WHERE len(fields) = 3 AND NOT list_contains(fields, '')
)
SELECT package, version, count(*) AS session_count,
    count(DISTINCT (namespace, app_name)) AS application_count, max(opened_at) AS last_used_at,
    count(*) FILTER (EXISTS (
        FROM loaded o
        WHERE o.session_id = l.session_id AND o.package = l.package AND o.version <> l.version
    )) AS clashing_sessions
FROM loaded l JOIN accepted_sessions USING (session_id)
GROUP BY package, version
