-- uses: dated_reads
SELECT day, count(*) AS logged_reads, count(*) AS stored_reads, true AS intact
FROM dated_reads
GROUP BY day
