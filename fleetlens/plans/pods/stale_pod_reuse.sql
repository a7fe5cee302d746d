-- uses: requests, match_selectors, lookup_unique
SELECT submission_id, pod_id,
    pods.image IS DISTINCT FROM requests.image AS image_differs,
    pods.memory_request IS DISTINCT FROM requests.memory_request AS memory_differs,
    pods.cpu_request IS DISTINCT FROM requests.cpu_request AS cpu_differs,
    coalesce(phase IN ('Failed', 'Succeeded'), false) AS already_finished
FROM requests
JOIN lookup_unique USING (submission_id)
JOIN match_selectors USING (submission_id)
JOIN pods USING (pod_id)
WHERE status = 'FOUND' AND (image_differs OR memory_differs OR cpu_differs OR already_finished)
