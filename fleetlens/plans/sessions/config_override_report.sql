-- uses: config_entries
WITH below AS (
    FROM config_entries
    WHERE layer < 2
    QUALIFY layer = max(layer) OVER (PARTITION BY session_id, conf_key)
), judged AS (
    SELECT conf_key, own.conf_value,
        CASE WHEN above.layer IS NOT NULL THEN 'shadowed' WHEN below.layer IS NULL THEN 'added'
            WHEN own.conf_value IS NOT DISTINCT FROM below.conf_value THEN 'redundant'
            ELSE 'changed' END AS effect,
        count(own.conf_value) OVER (PARTITION BY conf_key, own.conf_value) AS popularity
    FROM (FROM config_entries WHERE layer = 2) own
    LEFT JOIN (FROM config_entries WHERE layer = 3) above USING (session_id, conf_key)
    LEFT JOIN below USING (session_id, conf_key)
)
SELECT conf_key, count(*) AS session_count,
    count(*) FILTER (effect = 'shadowed') AS shadowed,
    count(*) FILTER (effect = 'added') AS added,
    count(*) FILTER (effect = 'redundant') AS redundant,
    count(*) FILTER (effect = 'changed') AS changed,
    first(conf_value ORDER BY popularity DESC, conf_value) AS top_value
FROM judged
GROUP BY conf_key
