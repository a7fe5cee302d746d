-- One row per valid submission and distinct secret name in its list.
-- uses: checked_submissions, secret_bindings
SELECT DISTINCT submission_id, submitted_at, namespace, application_name, secret_name
FROM checked_submissions JOIN secret_bindings USING (submission_id)
WHERE is_valid
