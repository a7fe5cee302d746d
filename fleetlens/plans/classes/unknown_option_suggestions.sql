-- uses: checked_submissions, resolve_declarations, bind_arguments
-- levenshtein counts bytes, so each pair is first respelled in one-byte characters.
WITH passed AS (
    SELECT classpath AS job_class, option, count(*) AS submission_count,
        max(submitted_at) AS last_seen_at
    FROM bind_arguments JOIN checked_submissions USING (submission_id)
    WHERE status = 'UNKNOWN'
    GROUP BY ALL
), compared AS (
    SELECT p.*, d.option AS candidate,
        array_to_string(list_sort(list_distinct(string_split(p.option || d.option, ''))), '')
            AS letters,
        array_to_string([chr(n::INTEGER) FOR n IN range(1, 128)], '') AS plain,
        levenshtein(translate(p.option, letters, plain), translate(d.option, letters, plain))
            AS edits
    FROM passed p JOIN resolve_declarations d USING (job_class)
)
SELECT job_class, option, submission_count, last_seen_at,
    CASE WHEN edits <= 2 THEN candidate END AS suggestion,
    CASE WHEN edits <= 2 THEN edits::INTEGER END AS distance
FROM compared
QUALIFY row_number() OVER (PARTITION BY job_class, option ORDER BY edits, candidate) = 1
