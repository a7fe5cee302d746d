-- uses: run_outcomes
SELECT namespace, outcome, count(*) AS run_count, sum(elapsed_s)::BIGINT AS total_elapsed_s,
    count(*) FILTER (NOT cleanup) AS pods_left,
    count(*) / sum(count(*)) OVER (PARTITION BY namespace) AS share
FROM run_outcomes
GROUP BY namespace, outcome
