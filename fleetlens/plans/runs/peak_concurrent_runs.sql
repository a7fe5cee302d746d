-- uses: run_spans
WITH scoped AS (
    SELECT unnest([namespace, NULL]) AS namespace,
        timezone('UTC', started_at) AS started_at, timezone('UTC', ended_at) AS ended_at
    FROM run_spans
), steps AS (
    SELECT namespace, started_at AS instant, 1 AS step FROM scoped
    UNION ALL
    SELECT namespace, ended_at, -1 FROM scoped
    UNION ALL
    SELECT namespace, unnest(range((started_at::DATE + 1)::TIMESTAMP, ended_at, INTERVAL 1 DAY)), 0
    FROM scoped
), levels AS (
    SELECT namespace, instant,
        sum(sum(step)) OVER (PARTITION BY namespace ORDER BY instant) AS active
    FROM steps
    GROUP BY namespace, instant
)
SELECT namespace, instant::DATE AS day, max(active)::BIGINT AS peak_runs,
    timezone('UTC', first(instant ORDER BY active DESC, instant)) AS peak_at
FROM levels
WHERE active > 0
GROUP BY ALL
