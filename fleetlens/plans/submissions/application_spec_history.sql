-- uses: checked_submissions
WITH numbered AS (
    SELECT * REPLACE (coalesce(secrets_csv, '') AS secrets_csv),
        row_number() OVER (
            PARTITION BY namespace, application_name ORDER BY submitted_at, submission_id
        ) - row_number() OVER (
            PARTITION BY namespace, application_name, image, classpath, memory_request,
                cpu_request, coalesce(secrets_csv, '')
            ORDER BY submitted_at, submission_id
        ) AS island
    FROM checked_submissions
    WHERE is_valid
)
SELECT namespace, application_name, (row_number() OVER history)::INTEGER AS version,
    image, classpath, memory_request, cpu_request, secrets_csv,
    min(submitted_at) AS valid_from,
    lead(min(submitted_at)) OVER history AS valid_to,
    count(*) AS submission_count
FROM numbered
GROUP BY namespace, application_name, image, classpath, memory_request, cpu_request, secrets_csv,
    island
WINDOW history AS (
    PARTITION BY namespace, application_name ORDER BY min((submitted_at, submission_id))
)
