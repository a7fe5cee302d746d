-- uses: judged_reads
WITH deciding AS (
    SELECT run_id, seq, waited_us // 1000000 AS elapsed_s, fatal_detail,
        CASE WHEN len(stuck) > 0 THEN 'FATAL' WHEN phase = 'Pending' THEN 'TIMEOUT'
            ELSE 'STARTED' END AS verdict
    FROM judged_reads
    WHERE len(stuck) > 0 OR phase IS DISTINCT FROM 'Pending' OR waited_us > 300000000
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq) = 1
)
SELECT run_id, coalesce(verdict, 'PENDING') AS startup, seq, elapsed_s, fatal_detail
FROM (SELECT DISTINCT run_id FROM observations) LEFT JOIN deciding USING (run_id)
