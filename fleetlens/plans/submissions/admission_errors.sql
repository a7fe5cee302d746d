-- uses: requests, final_labels, secret_references
WITH fields (submission_id, field, value) AS (
    SELECT submission_id, unnest(['namespace', 'pod_name', 'memory_request', 'cpu_request']),
        unnest([namespace, pod_name, memory_request, cpu_request])
    FROM requests
    UNION
    SELECT submission_id, unnest(['label_key', 'label_value']), unnest([label_key, label_value])
    FROM final_labels
    UNION
    SELECT submission_id, 'secret_name', secret_name FROM secret_references
), checked AS (
    SELECT *, string_split(value, '/') AS parts,
        len(parts[1]) <= 253 AND list_bool_and([
            regexp_full_match(word, '[a-z0-9]([-a-z0-9]*[a-z0-9])?')
            FOR word IN string_split(parts[1], '.')
        ]) AS starts_with_domain,
        len(parts[-1]) <= 63
            AND regexp_full_match(parts[-1], '([A-Za-z0-9][-A-Za-z0-9_.]*)?[A-Za-z0-9]')
            AS ends_with_word
    FROM fields
)
SELECT submission_id, field, value
FROM checked
WHERE NOT CASE
    WHEN field = 'namespace' THEN starts_with_domain AND regexp_full_match(value, '[^./]{1,63}')
    WHEN field IN ('pod_name', 'secret_name') THEN len(parts) = 1 AND starts_with_domain
    WHEN field = 'label_key'
        THEN ends_with_word AND (len(parts) = 1 OR (len(parts) = 2 AND starts_with_domain))
    WHEN field = 'label_value' THEN value = '' OR (len(parts) = 1 AND ends_with_word)
    ELSE regexp_full_match(value, '\+?(\d+\.?\d*|\.\d+)([numkMGTPE]|[KMGTPE]i|[eE][-+]?\d+)?')
END
