-- uses: requests
SELECT submission_id, namespace, pod_name, fingerprint, selector FROM requests
