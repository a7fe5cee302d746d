SELECT year(l_shipdate)::INTEGER AS ship_year, count(*) AS line_count,
    count(DISTINCT l_orderkey) AS order_count,
    min(l_orderkey) AS min_orderkey, max(l_orderkey) AS max_orderkey
FROM lineitem
GROUP BY ship_year
