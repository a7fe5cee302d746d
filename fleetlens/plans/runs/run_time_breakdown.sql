-- uses: followed_runs, startup_outcomes, accepted_sessions
WITH moments AS (
    SELECT DISTINCT r.run_id, r.namespace, r.pod_name, outcome, epoch_us(submitted_at) AS m1,
        greatest(m1, epoch_us(r.wait_started_at)) AS m2,
        greatest(m2, epoch_us(o.observed_at)) AS m3,
        greatest(m3, epoch_us(decided_at)) AS m4
    FROM followed_runs r
    JOIN submissions ON submission_id = r.run_id
    JOIN startup_outcomes s ON s.run_id = r.run_id
    JOIN observations o ON o.run_id = r.run_id AND o.seq = s.seq
    WHERE outcome IN ('SUCCEEDED', 'FAILED')
), periods AS (
    SELECT run_id, greatest(epoch_us(opened_at), m3) AS opened,
        least(epoch_us(closed_at), m4) AS closed
    FROM moments JOIN accepted_sessions ON submission_id = run_id
    WHERE opened < closed
), gains AS (
    SELECT run_id, greatest(0, closed - greatest(opened, max(closed) OVER (
        PARTITION BY run_id ORDER BY opened ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ))) AS gain
    FROM periods
)
SELECT run_id, namespace, pod_name, outcome, m2 - m1 AS placement_us, m3 - m2 AS startup_us,
    coalesce(sum(gain), 0)::BIGINT AS spark_us, m4 - m3 - spark_us AS outside_us
FROM moments LEFT JOIN gains USING (run_id)
GROUP BY run_id, namespace, pod_name, outcome, m1, m2, m3, m4
