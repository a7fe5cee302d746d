-- uses: requests
SELECT fingerprint, count(DISTINCT selector) AS selector_count, count(*) AS request_count,
    count(DISTINCT namespace) AS namespace_count, min(submission_id) AS first_submission_id,
    CASE WHEN count(DISTINCT hashed_text) = 1 THEN 'SAME_TEXT' ELSE 'HASH' END AS cause
FROM requests
GROUP BY fingerprint
HAVING selector_count > 1
