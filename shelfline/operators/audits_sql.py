"""Check SQL (DuckDB dialect) for the data-quality audits.

Where the Spark operator uses a shortcut (a week mask of stocked days, gaps
between consecutive present days, islands by row number), the SQL states the
rule directly, day by day, so the two are independent.
"""

_WEEK_END = "CAST({d} + CAST(6 - dayofweek({d}) AS INTEGER) AS DATE)"

DROPPED_SALES_AUDIT_SQL = f"""
SELECT * FROM (
  SELECT s.trans_id, s.prod_key, s.store_key, s.trans_dt, s.sales_qty, s.sales_amt,
         {_WEEK_END.format(d='s.trans_dt')} AS end_day_of_wk,
         CASE
           WHEN s.prod_key IS NULL OR s.store_key IS NULL OR s.trans_dt IS NULL THEN 'null_key'
           WHEN NOT EXISTS (SELECT 1 FROM retail_calendar c WHERE c.cal_dt = s.trans_dt)
             THEN 'outside_calendar'
           WHEN NOT EXISTS (SELECT 1 FROM retail_inventory i
                            WHERE i.prod_key = s.prod_key AND i.store_key = s.store_key
                              AND i.cal_dt = s.trans_dt)
             THEN 'no_day_stock'
           WHEN NOT EXISTS (SELECT 1 FROM retail_inventory i
                            WHERE i.prod_key = s.prod_key AND i.store_key = s.store_key
                              AND i.cal_dt = {_WEEK_END.format(d='s.trans_dt')})
             THEN 'no_week_end_stock'
         END AS reason
  FROM retail_sales s
) a
WHERE reason IS NOT NULL
"""

INVENTORY_DUPLICATE_KEYS_SQL = """
SELECT cal_dt, store_key, prod_key, CAST(sum(n) AS BIGINT) AS row_count,
       count(*) AS distinct_rows, count(*) > 1 AS conflicting
FROM (SELECT cal_dt, store_key, prod_key, inventory_on_hand_qty, inventory_on_order_qty,
             out_of_stock_flg, waste_qty, promotion_flg, next_delivery_dt, count(*) AS n
      FROM retail_inventory GROUP BY ALL) r
GROUP BY cal_dt, store_key, prod_key
HAVING sum(n) >= 2
"""

SALES_DUPLICATE_LINES_SQL = """
SELECT trans_id, prod_key, store_key, trans_dt, trans_time, sales_qty, sales_price, sales_amt,
       discount, sales_cost, sales_mgrn, ship_cost, count(*) AS copies
FROM retail_sales
GROUP BY ALL
HAVING count(*) >= 2
"""

_SERIES_DAYS = """
SELECT DISTINCT store_key, prod_key, cal_dt FROM retail_inventory
WHERE store_key IS NOT NULL AND prod_key IS NOT NULL AND cal_dt IS NOT NULL
"""

INVENTORY_GAP_DAYS_SQL = f"""
WITH d AS ({_SERIES_DAYS}),
span AS (SELECT store_key, prod_key, min(cal_dt) AS lo, max(cal_dt) AS hi FROM d GROUP BY 1, 2),
every_day AS (
  SELECT store_key, prod_key,
         CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS missing_dt
  FROM span)
SELECT e.store_key, e.prod_key, e.missing_dt
FROM every_day e
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.store_key = e.store_key AND d.prod_key = e.prod_key
                  AND d.cal_dt = e.missing_dt)
"""

FLAG_STOCK_MISMATCH_SQL = """
SELECT cal_dt, store_key, prod_key, inventory_on_hand_qty, out_of_stock_flg
FROM retail_inventory
WHERE (out_of_stock_flg = 1 AND inventory_on_hand_qty > 0)
   OR (out_of_stock_flg = 0 AND inventory_on_hand_qty = 0)
"""

STOCKOUT_STREAKS_SQL = f"""
WITH d AS ({_SERIES_DAYS.replace('WHERE', 'WHERE out_of_stock_flg = 1 AND')}),
starts AS (SELECT * FROM d a WHERE NOT EXISTS (
  SELECT 1 FROM d b WHERE b.store_key = a.store_key AND b.prod_key = a.prod_key
                      AND b.cal_dt = a.cal_dt - 1)),
ends AS (SELECT * FROM d a WHERE NOT EXISTS (
  SELECT 1 FROM d b WHERE b.store_key = a.store_key AND b.prod_key = a.prod_key
                      AND b.cal_dt = a.cal_dt + 1))
SELECT s.store_key, s.prod_key, s.cal_dt AS start_dt, min(e.cal_dt) AS end_dt,
       CAST(min(e.cal_dt) - s.cal_dt + 1 AS INTEGER) AS days
FROM starts s
JOIN ends e ON e.store_key = s.store_key AND e.prod_key = s.prod_key AND e.cal_dt >= s.cal_dt
GROUP BY s.store_key, s.prod_key, s.cal_dt
"""

STOCKOUT_ALERTS_SQL = f"SELECT store_key, prod_key, start_dt FROM ({STOCKOUT_STREAKS_SQL}) s"
