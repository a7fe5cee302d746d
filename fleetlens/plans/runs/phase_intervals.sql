WITH islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY run_id ORDER BY seq)
            - row_number() OVER (PARTITION BY run_id, phase ORDER BY seq) AS island
    FROM (SELECT DISTINCT run_id, seq, phase, observed_at FROM observations)
), stays AS (
    SELECT run_id, min(seq) AS first_seq, phase, arg_min(observed_at, seq) AS entered_at,
        count(*) AS read_count
    FROM islands
    GROUP BY run_id, phase, island
)
SELECT run_id, first_seq, phase, entered_at,
    lead(entered_at) OVER (PARTITION BY run_id ORDER BY first_seq) AS left_at,
    epoch_us(left_at) - epoch_us(entered_at) AS duration_us, read_count
FROM stays
