-- uses: judged_reads
WITH shown AS (
    SELECT DISTINCT run_id, seq, namespace, observed_at,
        unnest([c.state.waiting.reason FOR c IN stuck]) AS reason
    FROM judged_reads
), windowed AS (
    SELECT *, floor(epoch_us(observed_at) / 900000000) - unnest(range(4)) AS quarter_hour FROM shown
)
SELECT to_timestamp(900 * quarter_hour) AS window_start, namespace, reason, count(*) AS read_count,
    count(DISTINCT run_id) AS run_count, min(observed_at) AS first_seen_at
FROM windowed
GROUP BY ALL
