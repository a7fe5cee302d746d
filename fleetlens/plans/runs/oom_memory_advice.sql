-- uses: followed_runs, checked_submissions, quantities
WITH sizes AS (
    SELECT request, ('1' || repeat('0', -tens))::HUGEINT AS divisor,
        ((digits || repeat('0', tens))::HUGEINT * (1::BIGINT << twos) + divisor - 1) // divisor
            AS bytes
    FROM quantities
    WHERE amount < 1e16
), used AS (
    SELECT r.namespace, pod_name, outcome, bytes::BIGINT AS bytes,
        len([c FOR c IN crashed IF c.state.terminated.reason = 'OOMKilled']) > 0 AS killed
    FROM followed_runs r
    JOIN checked_submissions ON submission_id = run_id
    JOIN sizes ON request = memory_request
    WHERE outcome IN ('SUCCEEDED', 'FAILED') AND bytes <= 1000000000000000
), applications AS (
    SELECT namespace, pod_name, count(*) AS run_count, count(*) FILTER (killed) AS killed_runs,
        max(bytes) FILTER (killed) AS largest_killed_bytes
    FROM used
    GROUP BY ALL
)
SELECT *, (
    SELECT min(bytes) FROM used
    WHERE used.namespace = a.namespace AND used.pod_name = a.pod_name
        AND outcome = 'SUCCEEDED' AND bytes > largest_killed_bytes
) AS advised_bytes
FROM applications a
WHERE killed_runs > 0
