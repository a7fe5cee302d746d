-- uses: judged_reads, startup_outcomes
WITH hurried AS (
    SELECT *,
        CASE WHEN len(stuck) > 0 THEN 'FATAL' WHEN phase IS DISTINCT FROM 'Pending' THEN 'STARTED'
            WHEN waited_us > 180000000 THEN 'TIMEOUT' END AS verdict
    FROM judged_reads
), runs AS (
    SELECT run_id, arg_min(namespace, seq) AS namespace,
        coalesce(arg_min(verdict, seq) FILTER (verdict IS NOT NULL), 'PENDING') AS startup_180,
        arg_min(failed, seq) FILTER (is_terminal) AS ended_badly
    FROM hurried
    GROUP BY run_id
)
SELECT namespace, startup_180, startup AS startup_300, count(*) AS run_count,
    count(*) FILTER (NOT ended_badly) AS finished_well
FROM runs JOIN startup_outcomes USING (run_id)
GROUP BY ALL
