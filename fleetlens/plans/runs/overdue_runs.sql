-- uses: judged_reads, run_outcomes
WITH ages AS (
    SELECT run_id, arg_max(waited_us, seq) // 1000000 AS age_s FROM judged_reads GROUP BY run_id
), usual AS (
    SELECT namespace, pod_name, count(*) AS runs, median(elapsed_s::DOUBLE) AS typical_s
    FROM run_outcomes
    WHERE outcome = 'SUCCEEDED'
    GROUP BY ALL
)
SELECT run_id, namespace, pod_name, age_s, coalesce(runs, 0) AS successes, typical_s,
    age_s > 3 * typical_s AS overdue
FROM run_outcomes JOIN ages USING (run_id) LEFT JOIN usual USING (namespace, pod_name)
WHERE outcome = 'RUNNING'
