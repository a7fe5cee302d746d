SELECT call_id,
    CASE WHEN ok THEN 'OK' WHEN attempt = 3 THEN 'EXHAUSTED' ELSE 'INCOMPLETE' END AS status,
    attempt AS attempts_used, [0, 1, 3][attempt] AS backoff_s,
    CASE WHEN NOT ok THEN error END AS error
FROM attempts
WHERE verb = 'read' AND attempt IN (1, 2, 3)
QUALIFY row_number() OVER (
    PARTITION BY call_id ORDER BY ok DESC, CASE WHEN ok THEN attempt ELSE -attempt END
) = 1
