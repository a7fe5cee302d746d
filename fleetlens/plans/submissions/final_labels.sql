-- One row per request and label, the fingerprint included.
-- uses: merge_labels, fingerprints
SELECT submission_id, label_key, label_value
FROM merge_labels
WHERE role = 'driver' AND label_key <> 'deterministic_pod_id'
UNION ALL
SELECT submission_id, 'deterministic_pod_id', fingerprint FROM fingerprints
