-- uses: followed_runs, checked_submissions
WITH paired AS (
    SELECT r.*, image, count(*) OVER (PARTITION BY image) AS image_runs
    FROM followed_runs r JOIN checked_submissions ON submission_id = run_id
    WHERE image IS NOT NULL
)
SELECT image, c.state.waiting.reason AS reason, count(DISTINCT run_id) AS fatal_runs,
    count(DISTINCT namespace) AS namespace_count,
    min(decided_at) AS first_seen_at, max(decided_at) AS last_seen_at,
    image_runs, count(DISTINCT run_id) / image_runs AS fatal_share
FROM (SELECT *, unnest(stuck) AS c FROM paired WHERE outcome = 'FATAL')
GROUP BY image, reason, image_runs
