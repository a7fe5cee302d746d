-- uses: requests
WITH gaps AS (
    SELECT *, epoch_us(submitted_at) - epoch_us(lag(submitted_at) OVER (
        PARTITION BY namespace, selector ORDER BY submitted_at
    )) AS gap_us
    FROM requests
), numbered AS (
    SELECT *, count(*) FILTER (gap_us > 3600000000) OVER (
        PARTITION BY namespace, selector ORDER BY submitted_at
    ) AS burst
    FROM gaps
)
SELECT namespace, selector, min(submitted_at) AS first_submitted_at,
    min(fingerprint) AS fingerprint, count(*) - 1 AS suppressed
FROM numbered
GROUP BY namespace, selector, burst
