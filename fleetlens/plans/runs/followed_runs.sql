-- Every run's outcome, with the containers of the read that decided it.
-- uses: judged_reads, startup_outcomes, completion_snapshots
WITH first_reads AS (
    SELECT run_id, namespace, pod_name, wait_started_at
    FROM observations
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq) = 1
)
SELECT f.*,
    CASE WHEN startup <> 'STARTED' THEN startup WHEN d.seq IS NULL THEN 'RUNNING'
        WHEN d.failed THEN 'FAILED' ELSE 'SUCCEEDED' END AS outcome,
    d.observed_at AS decided_at,
    d.waited_us // 1000000 AS elapsed_s,
    CASE outcome WHEN 'FATAL' THEN d.fatal_detail WHEN 'FAILED' THEN d.exit_detail END AS detail,
    outcome IN ('SUCCEEDED', 'FAILED') AS cleanup,
    d.seq AS decided_seq, d.stuck, d.crashed
FROM first_reads f
JOIN startup_outcomes s USING (run_id)
LEFT JOIN completion_snapshots c USING (run_id)
LEFT JOIN judged_reads d
    ON d.run_id = f.run_id AND d.seq = CASE WHEN startup = 'STARTED' THEN c.seq ELSE s.seq END
