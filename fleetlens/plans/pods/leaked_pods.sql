-- uses: run_outcomes, requests
WITH leaks AS (
    SELECT pod_id, namespace, pod_name, run_id, outcome, decided_at AS leaked_at
    FROM pods JOIN run_outcomes USING (namespace, pod_name)
    WHERE decided_at >= created_at
    QUALIFY row_number() OVER (PARTITION BY pod_id ORDER BY decided_at, run_id) = 1
        AND bool_and(outcome IN ('FATAL', 'TIMEOUT')) OVER (PARTITION BY pod_id)
)
SELECT *, (
    SELECT count(*) FROM requests r
    WHERE r.namespace = leaks.namespace AND r.pod_name = leaks.pod_name AND submitted_at > leaked_at
) AS later_submissions
FROM leaks
