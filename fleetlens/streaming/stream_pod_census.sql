-- uses: merge_pod_changes
SELECT namespace, phase, count(*) AS pod_count, count(last_change_id) AS changed_pods
FROM merge_pod_changes
GROUP BY ALL
