-- uses: run_outcomes
WITH days AS (
    SELECT namespace, timezone('UTC', wait_started_at)::DATE AS day, count(*) AS run_count,
        count(*) FILTER (outcome NOT IN ('PENDING', 'RUNNING')) AS decided_runs,
        count(*) FILTER (outcome = 'SUCCEEDED') AS succeeded_runs,
        count(*) FILTER (outcome IN ('FATAL', 'TIMEOUT')) AS startup_failures
    FROM run_outcomes
    GROUP BY ALL
)
SELECT *, succeeded_runs / nullif(decided_runs, 0) AS success_rate, (
    SELECT sum(w.succeeded_runs) / nullif(sum(w.decided_runs), 0)
    FROM days w
    WHERE w.namespace = days.namespace AND w.day BETWEEN days.day - 6 AND days.day
) AS success_rate_7d
FROM days
