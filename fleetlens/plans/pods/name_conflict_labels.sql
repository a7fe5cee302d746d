-- uses: requests, final_labels, lookup_unique
SELECT submission_id, label_key, pod_id, label_value AS wanted_value,
    pods.labels[label_key] AS pod_value,
    CASE WHEN pod_value IS NULL THEN 'MISSING' ELSE 'DIFFERENT' END AS difference
FROM requests
JOIN lookup_unique USING (submission_id)
JOIN final_labels USING (submission_id)
JOIN pods ON pods.namespace = requests.namespace AND pods.pod_name = requests.pod_name
WHERE status = 'ABSENT' AND pods.labels[label_key] IS DISTINCT FROM label_value
