"""Check SQL (DuckDB dialect) for the planning reports."""

from shelfline.operators.weekly_sql import WEEK_END_STOCK_SQL, WEEKLY_FACT_SQL

STORE_WEEK_SELL_THROUGH_SQL = f"""
WITH stock AS (
  SELECT end_day_of_wk, store_key, coalesce(sum(end_week_inventory), 0) AS closing_stock
  FROM ({WEEK_END_STOCK_SQL}) GROUP BY 1, 2),
sold AS (
  SELECT end_day_of_wk, store_key, sum(total_sales_qty) AS units
  FROM ({WEEKLY_FACT_SQL}) GROUP BY 1, 2)
SELECT end_day_of_wk, store_key, coalesce(units, 0) AS units_sold, closing_stock,
       closing_stock + coalesce(units, 0) AS units_available,
       coalesce(units, 0)::DOUBLE / nullif(closing_stock + coalesce(units, 0), 0)::DOUBLE
         AS sell_through
FROM stock LEFT JOIN sold USING (end_day_of_wk, store_key)
"""

LOST_SALES_ESTIMATE_SQL = """
WITH days AS (
  SELECT store_key, prod_key, cal_dt, bool_or(out_of_stock_flg = 1) AS is_out
  FROM retail_inventory
  WHERE store_key IS NOT NULL AND prod_key IS NOT NULL AND cal_dt IS NOT NULL
    AND out_of_stock_flg IN (0, 1)
  GROUP BY 1, 2, 3),
day_sales AS (
  SELECT d.*, coalesce((SELECT sum(s.sales_qty) FROM retail_sales s
                        WHERE s.store_key = d.store_key AND s.prod_key = d.prod_key
                          AND s.trans_dt = d.cal_dt), 0) AS units,
         coalesce((SELECT sum(s.sales_amt) FROM retail_sales s
                   WHERE s.store_key = d.store_key AND s.prod_key = d.prod_key
                     AND s.trans_dt = d.cal_dt), 0) AS amt
  FROM days d),
usual AS (
  SELECT store_key, prod_key, sum(units)::DOUBLE / count(*) AS normal,
         sum(amt)::DOUBLE / nullif(sum(units), 0)::DOUBLE AS price
  FROM day_sales WHERE NOT is_out GROUP BY 1, 2)
SELECT CAST(cal_dt + CAST(6 - dayofweek(cal_dt) AS INTEGER) AS DATE) AS end_day_of_wk,
       prod_key, store_key, count(*) AS out_of_stock_days,
       sum(CASE WHEN normal > units THEN normal - units WHEN normal IS NOT NULL THEN 0 END)
         AS lost_units,
       sum(CASE WHEN normal > units THEN normal - units WHEN normal IS NOT NULL THEN 0 END)
         * any_value(price) AS lost_amt
FROM day_sales LEFT JOIN usual USING (store_key, prod_key)
WHERE is_out GROUP BY 1, 2, 3
"""

STOCK_BALANCE_SQL = """
WITH stock AS (
  SELECT cal_dt, store_key, prod_key, max(inventory_on_hand_qty) AS closing,
         coalesce(max(waste_qty), 0) AS wasted
  FROM retail_inventory
  WHERE cal_dt IS NOT NULL AND store_key IS NOT NULL AND prod_key IS NOT NULL
  GROUP BY ALL),
sold AS (
  SELECT trans_dt, store_key, prod_key, sum(sales_qty) AS units
  FROM (SELECT DISTINCT * FROM retail_sales) GROUP BY ALL),
rest AS (
  SELECT today.*, earlier.closing AS opening, coalesce(units, 0) AS sold,
         today.closing - earlier.closing + coalesce(units, 0) + today.wasted AS change
  FROM stock today
  JOIN stock earlier ON earlier.store_key = today.store_key
    AND earlier.prod_key = today.prod_key AND earlier.cal_dt + 1 = today.cal_dt
  LEFT JOIN sold ON sold.store_key = today.store_key AND sold.prod_key = today.prod_key
    AND sold.trans_dt = today.cal_dt
  WHERE today.closing IS NOT NULL AND earlier.closing IS NOT NULL)
SELECT cal_dt, store_key, prod_key, opening AS opening_qty, sold AS sold_qty,
       wasted AS wasted_qty, CASE WHEN change > 0 THEN change ELSE 0 END AS received_qty,
       CASE WHEN change < 0 THEN -change ELSE 0 END AS missing_qty, closing AS closing_qty
FROM rest
"""

BASKET_PRODUCT_PAIRS_SQL = """
WITH held AS (
  SELECT DISTINCT trans_id, prod_key FROM retail_sales
  WHERE trans_id IS NOT NULL AND prod_key IS NOT NULL AND sales_qty > 0),
product AS (SELECT prod_key, count(*) AS baskets FROM held GROUP BY 1),
pair AS (
  SELECT a.prod_key AS prod_a, b.prod_key AS prod_b, count(*) AS baskets_both
  FROM held a JOIN held b ON a.trans_id = b.trans_id AND a.prod_key < b.prod_key GROUP BY 1, 2)
SELECT prod_a, prod_b, baskets_both, x.baskets AS baskets_a, y.baskets AS baskets_b,
       baskets_both::DOUBLE * (SELECT count(DISTINCT trans_id) FROM held)
         / (x.baskets::DOUBLE * y.baskets) AS lift
FROM pair JOIN product x ON x.prod_key = prod_a JOIN product y ON y.prod_key = prod_b
"""
