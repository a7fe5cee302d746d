-- Every session that has a namespace, once.
FROM spark_sessions
WHERE namespace <> ''
QUALIFY row_number() OVER (PARTITION BY session_id) = 1
