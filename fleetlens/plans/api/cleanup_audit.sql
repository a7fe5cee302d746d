-- uses: run_outcomes, retry_outcomes
WITH evidence AS (
    SELECT run_id, outcome,
        outcome IN ('SUCCEEDED', 'FAILED')
            OR (outcome = 'RUNNING' AND count(*) FILTER (status = 'EXHAUSTED') > 0) AS owed,
        count(*) FILTER (verb = 'delete') AS tried,
        count(*) FILTER (verb = 'delete' AND (ok OR http_status = 404)) AS worked
    FROM run_outcomes
    LEFT JOIN attempts ON submission_id = run_id
    LEFT JOIN retry_outcomes USING (call_id)
    GROUP BY run_id, outcome
)
SELECT run_id, outcome, owed,
    CASE
        WHEN owed AND worked > 0 THEN 'CLEANED'
        WHEN owed AND tried > 0 THEN 'DELETE_FAILED'
        WHEN owed THEN 'NOT_ATTEMPTED'
        WHEN tried > 0 THEN 'UNEXPECTED_DELETE'
        ELSE 'NOT_OWED'
    END AS status
FROM evidence
