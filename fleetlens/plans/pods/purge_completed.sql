-- uses: run_outcomes
SELECT pod_id, namespace, pod_name, created_at, phase
FROM pods
WHERE NOT EXISTS (
    FROM run_outcomes r
    WHERE r.namespace = pods.namespace AND r.pod_name = pods.pod_name
        AND outcome IN ('SUCCEEDED', 'FAILED') AND decided_at >= created_at
)
