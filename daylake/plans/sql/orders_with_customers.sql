-- January 1996 orders joined to their customer, stamped in UTC and KST.
SELECT o_orderkey, o_custkey, o_totalprice, o_orderdate, c_name, c_mktsegment, c_nationkey,
       o_orderdate AS ts_utc, CAST(o_orderdate AS DATE) AS dt_utc,
       o_orderdate + INTERVAL 9 HOUR AS ts_kst, CAST(o_orderdate + INTERVAL 9 HOUR AS DATE) AS dt_kst
FROM orders JOIN customer ON o_custkey = c_custkey
WHERE o_orderdate >= TIMESTAMP '1996-01-01 00:00:00' AND o_orderdate < TIMESTAMP '1996-02-01 00:00:00'
