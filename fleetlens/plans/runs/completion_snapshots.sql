SELECT run_id, seq, namespace, pod_name, observed_at, phase,
    coalesce(array_to_string([c.state.terminated.exit_code FOR c IN container_statuses], ','), '')
        AS exit_codes
FROM observations
WHERE phase IN ('Failed', 'Succeeded')
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq) = 1
