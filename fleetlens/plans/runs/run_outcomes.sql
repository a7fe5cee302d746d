-- uses: followed_runs
SELECT * EXCLUDE (decided_seq, stuck, crashed) FROM followed_runs
