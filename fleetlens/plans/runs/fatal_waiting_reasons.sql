-- uses: judged_reads
SELECT run_id, seq, len(stuck)::INTEGER AS hit_count, fatal_detail
FROM judged_reads
WHERE len(stuck) > 0
