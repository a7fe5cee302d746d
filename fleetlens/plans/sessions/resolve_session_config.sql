-- uses: config_entries
FROM config_entries
QUALIFY layer = max(layer) OVER (PARTITION BY session_id, conf_key)
