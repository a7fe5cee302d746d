-- uses: judged_reads
WITH unbroken AS (
    SELECT *,
        CASE WHEN len(stuck) > 0 THEN 'FATAL' WHEN phase IS DISTINCT FROM 'Pending' THEN 'STARTED'
            WHEN waited_us > 300000000 THEN 'TIMEOUT' END AS verdict
    FROM judged_reads
    WHERE seq >= 0
    QUALIFY seq = row_number() OVER (PARTITION BY run_id ORDER BY seq) - 1
), decided AS (
    SELECT run_id, arg_min(namespace, seq) AS namespace, arg_min(pod_name, seq) AS pod_name,
        arg_min(verdict, seq) FILTER (verdict IS NOT NULL) AS startup,
        CASE WHEN startup = 'STARTED' THEN min(seq) FILTER (is_terminal)
            ELSE min(seq) FILTER (verdict IS NOT NULL) END AS seq
    FROM unbroken
    GROUP BY run_id
)
SELECT run_id, decided.namespace, decided.pod_name,
    CASE WHEN startup <> 'STARTED' THEN startup WHEN failed THEN 'FAILED' ELSE 'SUCCEEDED' END
        AS outcome,
    waited_us // 1000000 AS elapsed_s,
    CASE outcome WHEN 'FATAL' THEN fatal_detail WHEN 'FAILED' THEN exit_detail END AS detail,
    startup = 'STARTED' AS cleanup
FROM decided JOIN unbroken USING (run_id, seq)
