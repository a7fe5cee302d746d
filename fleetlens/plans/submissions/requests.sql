-- Every valid submission with its pod name, fingerprint, selector and final labels.
-- uses: checked_submissions, fingerprints, final_labels
SELECT *, application_name AS pod_name
FROM checked_submissions
JOIN fingerprints USING (submission_id)
JOIN (
    SELECT submission_id,
        string_agg(label_key || '=' || label_value, ',' ORDER BY label_key) AS selector,
        list({key: label_key, value: label_value}) AS label_list
    FROM final_labels
    GROUP BY submission_id
) USING (submission_id)
