-- uses: checked_submissions
-- Every readable request as digits, to be multiplied by 10 ** tens and by 2 ** twos.
WITH parts AS (
    SELECT request,
        regexp_extract(request, '^(\d+)(?:\.(\d+))?(.*)$', ['whole', 'fraction', 'suffix']) AS p
    FROM (SELECT DISTINCT unnest([cpu_request, memory_request]) AS request FROM checked_submissions)
    WHERE regexp_full_match(request, '\d+(\.\d+)?([mkMGT]|[KMGT]i|e\d\d?)?')
)
SELECT request, p.whole || p.fraction AS digits,
    CASE p.suffix WHEN 'm' THEN -3 WHEN 'k' THEN 3 WHEN 'M' THEN 6 WHEN 'G' THEN 9 WHEN 'T' THEN 12
        ELSE coalesce(try_cast(p.suffix[2:] AS INTEGER), 0) END - len(p.fraction) AS tens,
    10 * coalesce(list_position(['Ki', 'Mi', 'Gi', 'Ti'], p.suffix), 0) AS twos,
    digits::DOUBLE * 10 ** tens * 2 ** twos AS amount
FROM parts
