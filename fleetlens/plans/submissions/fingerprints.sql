-- The fingerprint of each valid submission's driver labels, and the text that it hashes.
-- uses: merge_labels
SELECT submission_id,
    string_agg(label_key || '-' || label_value, '' ORDER BY label_key) AS hashed_text,
    left(sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode(hashed_text)), 8) AS fingerprint
FROM merge_labels
WHERE role = 'driver'
GROUP BY submission_id
