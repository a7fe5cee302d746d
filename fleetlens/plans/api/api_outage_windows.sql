WITH reads AS (
    SELECT DISTINCT *, floor(epoch_us(attempted_at) / 300000000)::BIGINT AS slot
    FROM attempts
    WHERE verb = 'read'
), bad_slots AS (
    SELECT slot, slot - row_number() OVER (ORDER BY slot) AS outage
    FROM reads
    GROUP BY slot
    HAVING count(*) >= 5 AND count(*) FILTER (NOT ok) > count(*) / 2
)
SELECT to_timestamp(300 * min(slot)) AS outage_start,
    to_timestamp(300 * (max(slot) + 1)) AS outage_end,
    count(*) AS attempt_count, count(*) FILTER (NOT ok) AS failures,
    count(DISTINCT submission_id) FILTER (NOT ok) AS affected_submissions
FROM reads JOIN bad_slots USING (slot)
GROUP BY outage
