-- Each run from the start of its wait to its latest read, if that is any time at all.
SELECT run_id, arg_min(namespace, seq) AS namespace, arg_min(pod_name, seq) AS pod_name,
    arg_min(wait_started_at, seq) AS started_at, max(observed_at) AS ended_at
FROM observations
GROUP BY run_id
HAVING ended_at > started_at
