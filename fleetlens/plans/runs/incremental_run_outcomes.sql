-- uses: judged_reads, run_outcomes
WITH batched AS (
    SELECT *, date_trunc('week', timezone('UTC', received_at))::DATE AS batch,
        CASE WHEN len(stuck) > 0 THEN 'FATAL' WHEN phase IS DISTINCT FROM 'Pending' THEN 'STARTED'
            WHEN waited_us > 300000000 THEN 'TIMEOUT' END AS verdict
    FROM judged_reads
), first_batches AS (
    SELECT run_id, batch AS first_batch, max(batch) OVER (PARTITION BY run_id) AS last_batch,
        coalesce(arg_min(verdict, seq) FILTER (verdict IS NOT NULL), 'PENDING') AS startup,
        arg_min(failed, seq) FILTER (is_terminal) AS ended_badly
    FROM batched
    GROUP BY run_id, batch
    QUALIFY batch = min(batch) OVER (PARTITION BY run_id)
)
SELECT run_id, outcome, elapsed_s, detail, cleanup, first_batch, last_batch,
    CASE WHEN startup <> 'STARTED' THEN startup WHEN ended_badly THEN 'FAILED'
        WHEN NOT ended_badly THEN 'SUCCEEDED' ELSE 'RUNNING' END AS first_outcome
FROM run_outcomes JOIN first_batches USING (run_id)
