-- uses: followed_runs, exit_verdicts
WITH given_up AS (
    SELECT run_id, unnest([c.state.waiting.reason FOR c IN stuck]) AS reason
    FROM followed_runs
    WHERE outcome = 'FATAL'
    UNION
    SELECT run_id, outcome FROM followed_runs WHERE outcome = 'TIMEOUT'
), endings AS (
    SELECT run_id, min(seq) AS seq
    FROM observations JOIN followed_runs USING (run_id)
    WHERE phase IN ('Failed', 'Succeeded') AND seq > decided_seq
    GROUP BY run_id
)
SELECT reason, count(*) AS run_count, count(*) FILTER (NOT failed) AS succeeded_anyway,
    count(*) FILTER (failed) AS failed_anyway, min(run_id) FILTER (NOT failed) AS example_run_id
FROM given_up
LEFT JOIN endings USING (run_id)
LEFT JOIN exit_verdicts USING (run_id, seq)
GROUP BY reason
