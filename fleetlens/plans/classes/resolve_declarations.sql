SELECT job_class, name, '--' || replace(name, '_', '-') AS option,
    coalesce(required, false) AS required, tooltip, depth
FROM arg_declarations
WHERE is_argument
QUALIFY row_number() OVER (PARTITION BY job_class, name ORDER BY depth) = 1
