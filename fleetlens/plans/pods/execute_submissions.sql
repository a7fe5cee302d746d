-- uses: checked_submissions, run_outcomes, waiting_placements
SELECT submission_id, s.namespace, application_name AS pod_name,
    CASE WHEN NOT is_valid THEN 'VALIDATE' WHEN run_id IS NOT NULL THEN 'RUN' ELSE 'PLACE' END
        AS stage,
    CASE stage WHEN 'VALIDATE' THEN 'INVALID' WHEN 'RUN' THEN outcome ELSE action END AS result,
    CASE stage WHEN 'VALIDATE' THEN errors WHEN 'RUN' THEN r.detail END AS detail,
    CASE WHEN result NOT IN ('PENDING', 'RUNNING', 'CREATE', 'REUSE') THEN result = 'SUCCEEDED' END
        AS succeeded
FROM checked_submissions s
LEFT JOIN waiting_placements USING (submission_id)
LEFT JOIN run_outcomes r ON run_id = submission_id
