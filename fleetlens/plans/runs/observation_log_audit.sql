WITH reads AS (
    SELECT run_id, seq, observed_at, received_at, count(*) AS deliveries,
        lag(observed_at) OVER (PARTITION BY run_id ORDER BY seq) AS previous_at
    FROM observations
    GROUP BY run_id, seq, observed_at, received_at
), audited AS (
    SELECT run_id, count(*) AS read_count,
        (sum(deliveries) - count(*))::BIGINT AS repeated_rows,
        greatest(max(seq)::BIGINT + 1, 0) - count(*) FILTER (seq >= 0) AS missing_reads,
        count(*) FILTER (epoch_us(received_at) - epoch_us(observed_at) > 3600e6) AS late_reads,
        count(*) FILTER (observed_at < previous_at) AS clock_steps,
        run_id NOT IN (SELECT submission_id FROM submissions) AS no_submission
    FROM reads
    GROUP BY run_id
)
FROM audited
WHERE no_submission OR repeated_rows + missing_reads + late_reads + clock_steps > 0
