-- Every submission once, with defaults filled in and its errors.
SELECT * REPLACE (
        coalesce(application_name, 'spark-app') AS application_name,
        coalesce(memory_request, '1G') AS memory_request,
        coalesce(cpu_request, '1') AS cpu_request
    ),
    concat_ws(',',
        CASE WHEN image IS NULL THEN 'missing_image' END,
        CASE WHEN coalesce(namespace, '') = '' THEN 'missing_namespace' END,
        CASE WHEN classpath IS NULL THEN 'missing_classpath' END,
        CASE WHEN NOT contains(classpath, '.') THEN 'bad_classpath' END) AS errors,
    errors = '' AS is_valid
FROM submissions
QUALIFY row_number() OVER (PARTITION BY submission_id) = 1
