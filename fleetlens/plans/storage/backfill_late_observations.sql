-- uses: dated_reads
SELECT day, count(*) FILTER (NOT late) AS on_time_reads, count(*) FILTER (late) AS late_reads,
    count(*) AS stored_reads, count(DISTINCT run_id) FILTER (late) AS late_runs
FROM dated_reads
GROUP BY day
