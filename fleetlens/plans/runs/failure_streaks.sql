-- uses: run_outcomes
WITH decided AS (
    SELECT *, count(*) FILTER (outcome = 'SUCCEEDED') OVER (
        PARTITION BY namespace, pod_name ORDER BY wait_started_at, run_id
    ) AS successes
    FROM run_outcomes
    WHERE outcome NOT IN ('PENDING', 'RUNNING')
), streaks AS (
    SELECT first(run_id ORDER BY wait_started_at, run_id) AS first_run_id, namespace, pod_name,
        first(decided_at ORDER BY wait_started_at, run_id) AS began_at,
        count(*) AS failed_runs, successes + 1 AS successes
    FROM decided
    WHERE outcome <> 'SUCCEEDED'
    GROUP BY ALL
)
SELECT first_run_id, namespace, pod_name, began_at, failed_runs, run_id AS recovery_run_id,
    (epoch_us(decided_at) - epoch_us(began_at)) // 1000000 AS recovery_s
FROM streaks
LEFT JOIN (FROM decided WHERE outcome = 'SUCCEEDED') USING (namespace, pod_name, successes)
