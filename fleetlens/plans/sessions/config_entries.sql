-- One row per session, layer and key.
-- uses: accepted_sessions
WITH built AS (
    SELECT session_id, MAP {
        'spark.app.name': 'SparkK8sApp',
        'spark.master':
            'k8s://https://' || coalesce(api_host, 'None') || ':' || coalesce(api_port, 'None'),
        'spark.kubernetes.executor.container.image': executor_image,
        'spark.driver.host': driver_host,
        'spark.kubernetes.namespace': namespace,
        'spark.executor.instances': executor_instances::VARCHAR,
        'spark.executor.memory': executor_memory,
        'spark.executor.cores': executor_cores::VARCHAR,
        'spark.kubernetes.executor.podTemplateFile': template_file
    } AS conf
    FROM accepted_sessions
)
SELECT session_id, unnest(map_keys(conf)) AS conf_key, unnest(map_values(conf)) AS conf_value,
    0 AS layer
FROM built
UNION ALL
SELECT session_id, unnest((SELECT list(conf_key ORDER BY conf_key) FROM conf_defaults)),
    unnest((SELECT list(conf_value ORDER BY conf_key) FROM conf_defaults)), 1
FROM accepted_sessions
UNION ALL
SELECT session_id, unnest(map_keys(extra_conf)), unnest(map_values(extra_conf)), 2
FROM accepted_sessions
UNION ALL
SELECT session_id, 'spark.jars.packages', jars_packages, 3
FROM accepted_sessions
WHERE jars_packages <> ''
