-- uses: dated_reads
SELECT day, namespace, count(*) AS read_count, count(DISTINCT run_id) AS run_count,
    min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at,
    sum(coalesce(len(container_statuses), 0) + coalesce(len(init_container_statuses), 0))::BIGINT
        AS container_count,
    count(*) FILTER (container_statuses IS NULL) AS null_lists
FROM dated_reads
GROUP BY ALL
