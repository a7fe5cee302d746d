-- uses: resolve_declarations
WITH declared AS (
    SELECT submission_id, option, bool_or(required) AS required
    FROM submissions JOIN resolve_declarations ON job_class = classpath
    GROUP BY ALL
), supplied AS (
    FROM supplied_args SEMI JOIN submissions USING (submission_id)
    QUALIFY row_number() OVER (PARTITION BY submission_id, option ORDER BY pos DESC) = 1
)
SELECT submission_id, option, value,
    CASE WHEN required IS NULL THEN 'UNKNOWN' WHEN value IS NOT NULL THEN 'BOUND'
        WHEN required OR pos IS NOT NULL THEN 'MISSING' ELSE 'UNSET' END AS status
FROM declared FULL JOIN supplied USING (submission_id, option)
