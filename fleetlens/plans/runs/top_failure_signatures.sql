-- uses: followed_runs
WITH signatures AS (
    SELECT namespace, c.state.terminated.exit_code AS exit_code,
        coalesce(c.state.terminated.reason, '') AS reason,
        regexp_replace(split_part(regexp_replace(coalesce(c.state.terminated.message, ''),
            '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), chr(10), 1),
            '[0-9]+', '#', 'g') AS pattern,
        count(DISTINCT run_id) AS run_count, min(run_id) AS example_run_id
    FROM (SELECT *, unnest(crashed) AS c FROM followed_runs WHERE outcome = 'FAILED')
    GROUP BY ALL
)
SELECT namespace,
    (row_number() OVER (
        PARTITION BY namespace ORDER BY run_count DESC, exit_code, reason, pattern
    ))::INTEGER AS place,
    exit_code, reason, pattern, run_count, example_run_id
FROM signatures
QUALIFY place <= 5
