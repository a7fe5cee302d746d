-- uses: accepted_sessions, resolve_session_config, run_outcomes
WITH committers AS (
    SELECT session_id,
        max(conf_value) FILTER (
            conf_key = 'spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version'
        ) AS commit_algorithm,
        max(conf_value) FILTER (conf_key = 'spark.hadoop.fs.s3a.committer.name') AS committer
    FROM resolve_session_config
    GROUP BY session_id
)
SELECT session_id, run_id, commit_algorithm, committer,
    coalesce(commit_algorithm = '2', false) AS at_risk,
    EXISTS (
        FROM run_outcomes later
        WHERE later.namespace = r.namespace AND later.pod_name = r.pod_name
            AND later.outcome = 'SUCCEEDED' AND later.wait_started_at > r.decided_at
    ) AS rerun_ok
FROM accepted_sessions
JOIN committers USING (session_id)
JOIN run_outcomes r ON run_id = submission_id
WHERE outcome = 'FAILED'
