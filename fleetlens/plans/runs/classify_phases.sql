SELECT DISTINCT run_id, seq, phase, phase IS DISTINCT FROM 'Pending' AS has_started,
    coalesce(phase IN ('Failed', 'Succeeded'), false) AS is_terminal
FROM observations
