WITH RECURSIVE steps AS (
    FROM (SELECT job_class AS child, unnest(bases) AS base FROM job_classes) WHERE base IS NOT NULL
), found (job_class, ancestor, distance) USING KEY (job_class, ancestor) AS (
    SELECT DISTINCT child, base, 1 FROM steps
    UNION ALL
    SELECT DISTINCT f.job_class, base, f.distance + 1
    FROM found f
    JOIN steps ON child = f.ancestor
    ANTI JOIN recurring.found seen ON seen.job_class = f.job_class AND seen.ancestor = base
)
SELECT *, ancestor IN (SELECT job_class FROM job_classes) AS known FROM found
