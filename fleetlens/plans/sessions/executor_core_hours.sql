-- uses: accepted_sessions, resolve_session_config
WITH sizes AS (
    SELECT session_id, product(conf_value::DOUBLE) AS cores
    FROM resolve_session_config
    WHERE conf_key IN ('spark.executor.instances', 'spark.executor.cores')
        AND regexp_full_match(conf_value, '[0-9]{1,6}')
    GROUP BY session_id
    HAVING count(*) = 2
), periods AS (
    SELECT namespace, cores,
        timezone('UTC', opened_at) AS opened, timezone('UTC', closed_at) AS closed,
        unnest(range(opened::DATE::TIMESTAMP, closed, INTERVAL 1 DAY)) AS midnight
    FROM accepted_sessions LEFT JOIN sizes USING (session_id)
    WHERE closed_at > opened_at
)
SELECT namespace, midnight::DATE AS day, count(*) AS session_count,
    count(*) FILTER (cores IS NULL) AS unsized_sessions,
    coalesce(sum(cores * (
        epoch_us(least(closed, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(opened, midnight))
    ) / 3600e6), 0) AS core_hours
FROM periods
GROUP BY ALL
