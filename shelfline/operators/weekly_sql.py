"""Check SQL (DuckDB dialect) for the weekly fact and its variants.

Each constant states in plain SQL what the matching Spark function returns,
over tables registered under their stored names (``retail_sales`` and so on).
Tests run them in DuckDB and compare the rows with the Spark results.

DuckDB divides decimals as doubles, so ratios are computed on integer
hundredths: ``(200 |a| + |q|) // (2 |q|)`` rounds half up and ``|e| // |q|``
truncates.
"""

# Saturday on or after a date; DuckDB's dayofweek gives 0 for Sunday.
_WEEK_END = "CAST({d} + CAST(6 - dayofweek({d}) AS INTEGER) AS DATE)"


def merged_lines_sql(sales: str = "retail_sales") -> str:
    return f"""
SELECT prod_key, store_key, trans_dt, sales_qty, sales_price, sales_amt, sales_cost,
       day_of_wk_num, end_day_of_wk, inventory_on_hand_qty, inventory_on_order_qty,
       out_of_stock_flg, low_stock_flg,
       CAST(CASE WHEN low_stock_flg = 1 THEN sales_amt ELSE 0 END AS DECIMAL(38,2)) AS low_stock_amt,
       CAST(CASE WHEN out_of_stock_flg = 1 THEN sales_amt ELSE 0 END AS DECIMAL(38,2)) AS no_stock_amt,
       low_stock_flg + out_of_stock_flg AS stock_event_score
FROM (
  SELECT s.prod_key, s.store_key, s.trans_dt, s.sales_qty, s.sales_price, s.sales_amt,
         s.sales_cost, c.day_of_wk_num, {_WEEK_END.format(d='s.trans_dt')} AS end_day_of_wk,
         i.inventory_on_hand_qty, i.inventory_on_order_qty, i.out_of_stock_flg,
         CASE WHEN i.inventory_on_hand_qty < s.sales_qty THEN 1 ELSE 0 END AS low_stock_flg
  FROM {sales} s
  JOIN retail_calendar c ON c.cal_dt = s.trans_dt
  JOIN retail_inventory i
    ON i.prod_key = s.prod_key AND i.store_key = s.store_key AND i.cal_dt = s.trans_dt
) m
"""


MERGED_LINES_SQL = merged_lines_sql()

WEEK_END_STOCK_SQL = f"""
SELECT end_day_of_wk, prod_key, store_key, end_week_inventory, end_week_order_qty
FROM (
  SELECT cal_dt AS end_day_of_wk, prod_key, store_key,
         inventory_on_hand_qty AS end_week_inventory,
         inventory_on_order_qty AS end_week_order_qty,
         row_number() OVER (PARTITION BY cal_dt, prod_key, store_key
                            ORDER BY inventory_on_hand_qty DESC NULLS LAST,
                                     inventory_on_order_qty DESC NULLS LAST) AS rn
  FROM retail_inventory
  WHERE prod_key IS NOT NULL AND store_key IS NOT NULL
    AND cal_dt IN (SELECT {_WEEK_END.format(d='cal_dt')} FROM retail_calendar)
) r
WHERE rn = 1
"""


def weekly_totals_sql(sales: str = "retail_sales") -> str:
    return f"""
SELECT end_day_of_wk, prod_key, store_key,
       sum(sales_qty) AS sum_qty, sum(sales_amt) AS sum_amt, sum(sales_cost) AS sum_cost,
       CAST(sum(out_of_stock_flg) AS BIGINT) AS no_stock_instance,
       CAST(sum(stock_event_score) AS BIGINT) AS total_low_stock_impact,
       sum(low_stock_amt) AS potential_low_stock_impact,
       sum(no_stock_amt) AS no_stock_impact,
       CAST(sum(low_stock_flg) AS BIGINT) AS low_stock_instances
FROM ({merged_lines_sql(sales)}) merged
GROUP BY end_day_of_wk, prod_key, store_key
"""


def weekly_fact_sql(join: str = "JOIN", extra: str = "", sales: str = "retail_sales") -> str:
    return f"""
SELECT t.end_day_of_wk, t.prod_key, t.store_key,
       CAST(round(sum_qty, 2) AS DECIMAL(38,2)) AS total_sales_qty,
       CAST(round(sum_amt, 2) AS DECIMAL(38,2)) AS total_sales_amt,
       CAST(round(sum_cost, 2) AS DECIMAL(38,2)) AS total_sales_cost,
       CAST(sign(CAST(sum_amt * 100 AS HUGEINT)) * sign(CAST(sum_qty * 100 AS HUGEINT))
            * ((200 * abs(CAST(sum_amt * 100 AS HUGEINT)) + abs(CAST(sum_qty * 100 AS HUGEINT)))
               // nullif(2 * abs(CAST(sum_qty * 100 AS HUGEINT)), 0)) / 100.0 AS DECIMAL(38,2))
         AS avg_sales_price,
       round(no_stock_instance / 7 * 100, 2) AS percentage_store_stock,
       no_stock_instance,
       w.end_week_inventory, w.end_week_order_qty,
       total_low_stock_impact, potential_low_stock_impact, no_stock_impact, low_stock_instances,
       TRY_CAST(sign(CAST(w.end_week_inventory * 100 AS HUGEINT)) * sign(CAST(sum_qty * 100 AS HUGEINT))
            * (abs(CAST(w.end_week_inventory * 100 AS HUGEINT))
               // nullif(abs(CAST(round(sum_qty, 2) * 100 AS HUGEINT)), 0)) AS INTEGER)
         AS weeks_of_supply{extra}
FROM ({weekly_totals_sql(sales)}) t
{join} ({WEEK_END_STOCK_SQL}) w
  ON w.end_day_of_wk = t.end_day_of_wk AND w.prod_key = t.prod_key AND w.store_key = t.store_key
"""


WEEKLY_FACT_SQL = weekly_fact_sql()

WEEKLY_FACT_WITH_GAPS_SQL = weekly_fact_sql(
    "LEFT JOIN", ",\n       w.prod_key IS NOT NULL AS has_week_end_stock")

WEEKLY_TRANSACTION_COUNTS_SQL = f"""
SELECT {_WEEK_END.format(d='s.trans_dt')} AS end_day_of_wk, s.prod_key, s.store_key,
       count(*) AS line_count, count(DISTINCT s.trans_id) AS basket_count
FROM retail_sales s
JOIN retail_calendar c ON c.cal_dt = s.trans_dt
JOIN retail_inventory i
  ON i.prod_key = s.prod_key AND i.store_key = s.store_key AND i.cal_dt = s.trans_dt
GROUP BY 1, 2, 3
"""

OUT_OF_STOCK_DAY_RATIO_SQL = f"""
SELECT end_day_of_wk, prod_key, store_key, out_of_stock_days,
       round(out_of_stock_days / 7, 4) AS out_of_stock_day_ratio
FROM (
  SELECT {_WEEK_END.format(d='cal_dt')} AS end_day_of_wk, prod_key, store_key,
         count(DISTINCT CASE WHEN out_of_stock_flg = 1 THEN cal_dt END) AS out_of_stock_days
  FROM retail_inventory
  WHERE prod_key IS NOT NULL AND store_key IS NOT NULL
    AND cal_dt IN (SELECT cal_dt FROM retail_calendar)
  GROUP BY 1, 2, 3
) d
"""

NET_LOW_STOCK_IMPACT_SQL = f"""
SELECT t.end_day_of_wk, t.prod_key, t.store_key,
       CAST(round(net, 2) AS DECIMAL(38,2)) AS net_low_stock_impact
FROM (
  SELECT end_day_of_wk, prod_key, store_key,
         sum(CASE WHEN low_stock_flg = 1
                  THEN sales_amt - inventory_on_hand_qty * sales_price ELSE 0 END) AS net
  FROM ({MERGED_LINES_SQL}) m
  GROUP BY 1, 2, 3
) t
JOIN ({WEEK_END_STOCK_SQL}) w
  ON w.end_day_of_wk = t.end_day_of_wk AND w.prod_key = t.prod_key AND w.store_key = t.store_key
"""

FRACTIONAL_WEEKS_OF_SUPPLY_SQL = f"""
SELECT end_day_of_wk, prod_key, store_key,
       CAST(sign(e) * sign(q) * ((200 * abs(e) + abs(q)) // nullif(2 * abs(q), 0)) / 100.0
            AS DECIMAL(38,2)) AS fractional_weeks_of_supply
FROM (
  SELECT end_day_of_wk, prod_key, store_key,
         CAST(end_week_inventory * 100 AS HUGEINT) AS e,
         CAST(total_sales_qty * 100 AS HUGEINT) AS q
  FROM ({WEEKLY_FACT_SQL}) f
) x
"""

# The later batch: basket ids in the newest tenth of the id range.
NEWEST_TENTH_THRESHOLD_SQL = (
    "(SELECT min(trans_id) + (max(trans_id) - min(trans_id)) * 9 // 10 FROM retail_sales)")

_EARLIER_SALES = (f"(SELECT * FROM retail_sales WHERE trans_id IS NULL "
                  f"OR trans_id <= {NEWEST_TENTH_THRESHOLD_SQL})")

_FACT_METRICS = ["total_sales_qty", "total_sales_amt", "total_sales_cost", "avg_sales_price",
                 "percentage_store_stock", "no_stock_instance", "end_week_inventory",
                 "end_week_order_qty", "total_low_stock_impact", "potential_low_stock_impact",
                 "no_stock_impact", "low_stock_instances", "weeks_of_supply"]

FACT_REVISIONS_SQL = f"""
SELECT f2.end_day_of_wk, f2.prod_key, f2.store_key,
       CASE WHEN f1.prod_key IS NULL THEN 'added' ELSE 'changed' END AS change,
       f1.total_sales_amt AS old_total_sales_amt, f2.total_sales_amt AS new_total_sales_amt
FROM ({WEEKLY_FACT_SQL}) f2
LEFT JOIN ({weekly_fact_sql(sales=_EARLIER_SALES)}) f1
  ON f1.end_day_of_wk = f2.end_day_of_wk AND f1.prod_key = f2.prod_key
 AND f1.store_key = f2.store_key
WHERE f1.prod_key IS NULL
   OR {" OR ".join(f"f1.{c} IS DISTINCT FROM f2.{c}" for c in _FACT_METRICS)}
"""
