-- uses: requests, match_selectors
SELECT submission_id, count(pod_id) AS match_count,
    CASE match_count WHEN 0 THEN 'ABSENT' WHEN 1 THEN 'FOUND' ELSE 'AMBIGUOUS' END AS status,
    CASE match_count WHEN 1 THEN min(match_selectors.pod_name) END AS pod_name
FROM requests LEFT JOIN match_selectors USING (submission_id)
GROUP BY submission_id
