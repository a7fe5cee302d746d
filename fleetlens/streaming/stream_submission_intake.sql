-- uses: checked_submissions, fingerprints, lookup_unique
SELECT submission_id, coalesce(status, 'REJECTED') AS status, errors, fingerprint,
    pod_name AS matched_pod
FROM checked_submissions
LEFT JOIN fingerprints USING (submission_id)
LEFT JOIN lookup_unique USING (submission_id)
