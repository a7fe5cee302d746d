-- uses: run_spans
SELECT a.run_id, namespace, pod_name, count(*) AS overlap_count,
    count(*) FILTER (b.started_at < a.started_at) AS earlier_count
FROM run_spans a JOIN run_spans b USING (namespace, pod_name)
WHERE a.run_id <> b.run_id AND a.started_at < b.ended_at AND b.started_at < a.ended_at
GROUP BY ALL
