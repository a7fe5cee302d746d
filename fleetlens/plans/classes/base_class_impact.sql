-- uses: class_ancestors
WITH reached AS (
    SELECT ancestor, job_class FROM class_ancestors
    UNION
    SELECT ancestor, ancestor FROM class_ancestors
)
SELECT ancestor AS base_class, count(DISTINCT nullif(job_class, ancestor)) AS descendants,
    count(DISTINCT nullif(classpath, ancestor)) AS submitted_descendants,
    count(DISTINCT submission_id) AS submission_count, max(submitted_at) AS last_submitted_at
FROM reached LEFT JOIN submissions ON classpath = job_class
GROUP BY ancestor
