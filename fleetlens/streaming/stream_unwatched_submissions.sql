-- uses: checked_submissions
SELECT submission_id, s.namespace,
    CASE WHEN count(run_id) > 0 THEN 'WATCHED' ELSE 'UNWATCHED' END AS status,
    min(observed_at) AS first_seen_at,
    epoch_us(first_seen_at) - epoch_us(submitted_at) AS delay_us
FROM checked_submissions s
LEFT JOIN observations ON run_id = submission_id
    AND observed_at >= submitted_at AND observed_at <= submitted_at + INTERVAL 300 SECOND
WHERE is_valid
GROUP BY submission_id, s.namespace, submitted_at
