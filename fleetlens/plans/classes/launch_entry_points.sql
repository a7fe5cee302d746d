-- uses: checked_submissions, bind_arguments
WITH tallies AS (
    SELECT submission_id, arg_min(option, pos) FILTER (status = 'UNKNOWN') AS first_unknown,
        min(option) FILTER (status = 'MISSING') AS first_missing,
        count(DISTINCT option) FILTER (status = 'BOUND') AS bound
    FROM bind_arguments LEFT JOIN supplied_args USING (submission_id, option)
    GROUP BY submission_id
), judged AS (
    SELECT *,
        CASE
            WHEN classpath IS NULL OR NOT contains(classpath, '.') THEN 'BAD_CLASSPATH'
            WHEN regexp_extract(classpath, '(?s)^.*\.') NOT IN (
                SELECT regexp_extract(job_class, '(?s)^.*\.') FROM job_classes
            ) THEN 'NO_MODULE'
            WHEN job_class IS NULL THEN 'NO_CLASS'
            WHEN first_unknown IS NOT NULL THEN 'UNKNOWN_OPTION'
            WHEN first_missing IS NOT NULL THEN 'MISSING_OPTION'
            WHEN is_abstract THEN 'ABSTRACT'
            ELSE 'READY'
        END AS verdict
    FROM checked_submissions
    LEFT JOIN tallies USING (submission_id)
    LEFT JOIN job_classes ON job_class = classpath
)
SELECT submission_id, verdict,
    CASE verdict WHEN 'UNKNOWN_OPTION' THEN first_unknown WHEN 'MISSING_OPTION' THEN first_missing
        END AS culprit,
    CASE verdict WHEN 'READY' THEN coalesce(bound, 0) END AS bound_options
FROM judged
