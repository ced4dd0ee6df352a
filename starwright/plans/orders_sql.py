"""DuckDB reference query for the order star schema."""

ORDER_STAR_BUILD = """
    WITH nations AS (
        SELECT row_number() OVER (ORDER BY n_name NULLS LAST, n_nationkey) - 1 AS nation_id, n_nationkey,
               n_name AS nation_name, r_name AS region_name
        FROM nation LEFT JOIN region ON r_regionkey = n_regionkey
    )
    SELECT row_number() OVER (ORDER BY o_orderkey) - 1 AS fact_id, nation_id,
           dense_rank() OVER (ORDER BY c_mktsegment NULLS LAST) - 1 AS segment_id,
           nation_name, region_name, c_mktsegment AS segment, year(o_orderdate)::VARCHAR AS order_year,
           o_orderpriority AS priority, o_orderstatus AS status,
           CASE WHEN NOT isnan(o_totalprice) THEN o_totalprice END AS amount
    FROM orders JOIN customer ON c_custkey = o_custkey JOIN nations ON n_nationkey = c_nationkey
"""
