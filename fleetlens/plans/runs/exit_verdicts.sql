-- uses: judged_reads
SELECT run_id, seq, failed, exit_detail FROM judged_reads
