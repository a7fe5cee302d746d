-- Every status read once, with its UTC day and whether it arrived after that day.
SELECT *, timezone('UTC', observed_at)::DATE AS day,
    timezone('UTC', received_at)::DATE > day AS late
FROM observations
QUALIFY row_number() OVER (PARTITION BY run_id, seq) = 1
