-- uses: listed_pods
SELECT namespace, label_text AS selector, count(*) AS pod_count, min(pod_id) AS first_pod_id
FROM listed_pods
GROUP BY namespace, label_text, list_sort(coalesce(map_entries(labels), []))
