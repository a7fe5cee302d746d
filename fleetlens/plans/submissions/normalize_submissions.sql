-- uses: checked_submissions
SELECT submission_id, application_name, namespace, image, memory_request, cpu_request,
    CASE WHEN contains(classpath, '.') THEN regexp_extract(classpath, '(?s)^(.*)\.', 1) END
        AS module_path,
    CASE WHEN contains(classpath, '.') THEN string_split(classpath, '.')[-1] END AS class_name,
    errors, is_valid
FROM checked_submissions
