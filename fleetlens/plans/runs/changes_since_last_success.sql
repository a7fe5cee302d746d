-- uses: run_outcomes, checked_submissions
WITH paired AS (
    SELECT r.*, image, classpath, memory_request, cpu_request,
        coalesce(secrets_csv, '') AS secrets_csv
    FROM run_outcomes r JOIN checked_submissions ON submission_id = run_id
)
SELECT bad.run_id, bad.outcome, good.run_id AS baseline_run_id,
    CASE WHEN good.run_id IS NOT NULL THEN concat_ws(',',
        CASE WHEN bad.image IS DISTINCT FROM good.image THEN 'image' END,
        CASE WHEN bad.classpath IS DISTINCT FROM good.classpath THEN 'classpath' END,
        CASE WHEN bad.memory_request <> good.memory_request THEN 'memory_request' END,
        CASE WHEN bad.cpu_request <> good.cpu_request THEN 'cpu_request' END,
        CASE WHEN bad.secrets_csv <> good.secrets_csv THEN 'secrets_csv' END
    ) END AS changed
FROM paired bad
LEFT JOIN (FROM paired WHERE outcome = 'SUCCEEDED') good
    ON good.namespace = bad.namespace AND good.pod_name = bad.pod_name
    AND good.decided_at <= bad.wait_started_at
WHERE bad.outcome IN ('FAILED', 'FATAL', 'TIMEOUT')
QUALIFY row_number() OVER (
    PARTITION BY bad.run_id ORDER BY good.decided_at DESC, good.run_id DESC
) = 1
