-- uses: run_outcomes, checked_submissions, quantities
WITH charged AS (
    SELECT r.namespace, user_labels['team'] AS team, cpu.amount AS cores,
        mem.amount / 2 ** 30 AS gib, greatest(elapsed_s, 0) / 3600 AS hours,
        cores IS NOT NULL AND gib IS NOT NULL AS readable
    FROM run_outcomes r
    JOIN checked_submissions ON submission_id = run_id
    LEFT JOIN quantities cpu ON cpu.request = cpu_request
    LEFT JOIN quantities mem ON mem.request = memory_request
    WHERE outcome IN ('SUCCEEDED', 'FAILED')
)
SELECT namespace, team, count(*) AS run_count, count(*) FILTER (NOT readable) AS unreadable_runs,
    coalesce(sum(cores * hours) FILTER (readable), 0) AS core_hours,
    coalesce(sum(gib * hours) FILTER (readable), 0) AS gib_hours
FROM charged
GROUP BY ALL
