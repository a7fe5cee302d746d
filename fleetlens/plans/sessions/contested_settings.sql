-- uses: config_entries
SELECT session_id, conf_key, last(conf_value ORDER BY layer) AS conf_value, max(layer) AS layer,
    first(conf_value ORDER BY layer) AS lowest_value, count(*) AS layer_count
FROM config_entries
GROUP BY session_id, conf_key
HAVING layer_count > 1
