"""Check SQL (DuckDB dialect) for the dashboard reports over the weekly fact."""

from shelfline.operators.weekly_sql import WEEKLY_FACT_SQL

WEEKLY_STAR_VIEW_SQL = f"""
SELECT f.*, p.prod_name, p.brand_name, p.category_name, p.subcategory_name,
       s.store_desc, s.city, s.region, s.market_name, c.yr_wk_num, c.yr_mnth_num
FROM ({WEEKLY_FACT_SQL}) f
LEFT JOIN retail_product p ON p.prod_key = f.prod_key
LEFT JOIN retail_store s ON s.store_key = f.store_key
LEFT JOIN retail_calendar c ON c.cal_dt = f.end_day_of_wk
"""

CATEGORY_WEEK_ROLLUP_SQL = f"""
SELECT f.end_day_of_wk, p.category_name,
       sum(total_sales_qty) AS total_sales_qty, sum(total_sales_amt) AS total_sales_amt,
       sum(total_sales_cost) AS total_sales_cost,
       sum(potential_low_stock_impact) AS potential_low_stock_impact,
       sum(no_stock_impact) AS no_stock_impact,
       CAST(sum(low_stock_instances) AS BIGINT) AS low_stock_instances,
       CAST(sum(no_stock_instance) AS BIGINT) AS no_stock_instance,
       count(*) AS fact_rows
FROM ({WEEKLY_FACT_SQL}) f
LEFT JOIN (SELECT prod_key, min(category_name) AS category_name
           FROM retail_product WHERE prod_key IS NOT NULL GROUP BY prod_key) p
  ON p.prod_key = f.prod_key
GROUP BY 1, 2
"""

MARKET_WEEK_ROLLUP_SQL = f"""
SELECT f.end_day_of_wk, s.market_key,
       sum(total_sales_amt) AS total_sales_amt, sum(total_sales_cost) AS total_sales_cost,
       sum(no_stock_impact) AS no_stock_impact,
       sum(potential_low_stock_impact) AS potential_low_stock_impact,
       count(DISTINCT f.store_key) AS stores, count(*) AS fact_rows
FROM ({WEEKLY_FACT_SQL}) f
LEFT JOIN (SELECT store_key, min(market_key) AS market_key
           FROM retail_store WHERE store_key IS NOT NULL GROUP BY store_key) s
  ON s.store_key = f.store_key
GROUP BY 1, 2
"""

TOP_LOW_STOCK_PRODUCTS_SQL = f"""
SELECT end_day_of_wk, rank, prod_key, low_stock_amt
FROM (
  SELECT end_day_of_wk, prod_key, low_stock_amt,
         CAST(row_number() OVER (PARTITION BY end_day_of_wk
                                 ORDER BY low_stock_amt DESC, prod_key) AS INTEGER) AS rank
  FROM (SELECT end_day_of_wk, prod_key, sum(potential_low_stock_impact) AS low_stock_amt
        FROM ({WEEKLY_FACT_SQL}) f GROUP BY 1, 2) g
  WHERE low_stock_amt > 0
) r
WHERE rank <= 10
"""
