-- uses: requests
SELECT submission_id, pod_id, pods.namespace, pods.pod_name
FROM requests
JOIN pods ON pods.namespace = requests.namespace
WHERE list_has_all(map_entries(pods.labels), label_list)
