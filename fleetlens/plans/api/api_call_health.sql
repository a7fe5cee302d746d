SELECT timezone('UTC', date_trunc('hour', timezone('UTC', attempted_at))) AS hour_start, verb,
    count(*) AS attempt_count, count(DISTINCT call_id) AS call_count,
    count(*) FILTER (attempt > 1) AS retries,
    count(*) FILTER (NOT ok AND (verb <> 'delete' OR http_status IS DISTINCT FROM 404)) AS failures,
    count(*) FILTER (http_status IS NULL) AS unanswered,
    list(latency_ms ORDER BY latency_ms NULLS LAST)[ceil(0.95 * count(latency_ms))::BIGINT]
        AS p95_latency_ms
FROM (SELECT DISTINCT * FROM attempts)
GROUP BY hour_start, verb
