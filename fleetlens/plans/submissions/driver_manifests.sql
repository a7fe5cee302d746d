-- uses: requests
SELECT submission_id, namespace, pod_name, selector, image, memory_request, cpu_request,
    [classpath, '--application-name', pod_name] AS job_args,
    coalesce(string_split(nullif(secrets_csv, ''), ','), []) AS env_from,
    nullif(secrets_csv, '') AS secrets_env
FROM requests
