-- uses: listed_pods, purge_completed, requests, waiting_placements
SELECT namespace, pod_name, 'KEPT' AS origin, created_at, phase, image, label_text AS labels
FROM listed_pods SEMI JOIN purge_completed USING (pod_id)
UNION ALL
SELECT namespace, pod_name, 'CREATED', submitted_at, 'Pending', image, selector
FROM requests JOIN waiting_placements USING (submission_id)
WHERE action = 'CREATE'
