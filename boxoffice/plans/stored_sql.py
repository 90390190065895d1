"""Reference SQL (DuckDB) for the stored-ledger jobs."""

from .sql_parts import RESOLVED_LEDGER, half_even_div, half_even_ratio, occupancy

RUNNING_TOTALS_SQL = f"""
WITH {RESOLVED_LEDGER}
SELECT show_id, sale_date,
       CAST(sum(coalesce(sold, 0)) OVER w AS BIGINT) AS cum_sold,
       CAST(sum(coalesce(revenue, 0)) OVER w AS DECIMAL(18,2)) AS cum_revenue
FROM resolved
WINDOW w AS (PARTITION BY show_id ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

LEDGER_REBUILD_JOB_SQL = f"""
WITH {RESOLVED_LEDGER},
run AS (
  SELECT show_id, sale_date, row_id, sold, cum_sold AS stored_sold, cum_revenue AS stored_revenue,
         CAST(sum(coalesce(sold, 0)) OVER w AS BIGINT) AS new_sold,
         CAST(sum(coalesce(revenue, 0)) OVER w AS DECIMAL(18,2)) AS new_revenue
  FROM resolved
  WINDOW w AS (PARTITION BY show_id ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT show_id, sale_date, row_id, sold, new_sold AS cum_sold, new_revenue AS cum_revenue,
       CAST(CASE WHEN new_sold > 0
                 THEN trunc(CAST(new_revenue AS DECIMAL(38,10)) * 100 / new_sold) / 100
                 ELSE 0 END AS DECIMAL(18,2)) AS avg_price,
       (stored_sold IS DISTINCT FROM new_sold OR stored_revenue IS DISTINCT FROM new_revenue) AS changed
FROM run
"""

LATEST_PER_SHOW_SQL = """
SELECT show_id, CAST(rank AS INTEGER) AS rank, row_id, sale_date, cum_sold FROM (
  SELECT *, row_number() OVER (PARTITION BY show_id
                               ORDER BY sale_date DESC, captured_at DESC, row_id DESC) AS rank
  FROM daily_sales)
WHERE rank <= 1
"""

SHOW_FIRST_DAYS_SQL = f"""
WITH {RESOLVED_LEDGER},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY sale_date) AS day_no FROM resolved)
SELECT show_id, CAST(day_no AS INTEGER) AS day_no, sale_date, sold, revenue,
       CAST(sum(coalesce(sold, 0)) OVER w AS BIGINT) AS cum_sold,
       CAST(sum(coalesce(revenue, 0)) OVER w AS DECIMAL(18,2)) AS cum_revenue
FROM numbered
WHERE day_no <= 7
WINDOW w AS (PARTITION BY show_id ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

PRICE_CARRY_FORWARD_SQL = f"""
WITH {RESOLVED_LEDGER},
priced AS (
  SELECT show_id, sale_date, cum_sold, cum_revenue,
         CASE WHEN sold > 0 AND revenue > 0
              THEN {half_even_div('CAST(revenue * 100 AS HUGEINT)', 'CAST(sold AS HUGEINT) * 100')} END
           AS day_price
  FROM resolved),
carried AS (
  SELECT *, last_value(day_price IGNORE NULLS) OVER (PARTITION BY show_id ORDER BY sale_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price
  FROM priced)
SELECT show_id, sale_date, CAST(price AS DECIMAL(18,2)) AS price,
       CAST(CASE WHEN cum_revenue > 0 THEN cum_revenue
                 WHEN price IS NOT NULL THEN cum_sold * price
                 ELSE cum_revenue END AS DECIMAL(18,2)) AS cum_revenue_filled
FROM carried
"""

WEEKLY_SALES_VELOCITY_SQL = f"""
WITH {RESOLVED_LEDGER}
SELECT show_id, sale_date,
       CAST(sum(sold) OVER w AS BIGINT) AS sold_7d,
       CAST(sum(coalesce(revenue, 0)) OVER w AS DECIMAL(18,2)) AS revenue_7d,
       CAST(count(*) FILTER (WHERE sold > 0) OVER w AS INTEGER) AS days_with_sales
FROM resolved
WINDOW w AS (PARTITION BY show_id ORDER BY sale_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

SALES_METRICS_SQL = f"""
WITH j AS (
  SELECT d.row_id, d.show_id, d.sale_date, d.cum_sold, d.cum_revenue,
         CAST(coalesce(s.capacity, 0) AS BIGINT) AS capacity
  FROM daily_sales d LEFT JOIN shows s ON s.show_id = d.show_id)
SELECT row_id, show_id, sale_date, capacity,
       CAST(CASE WHEN capacity = 0 THEN 0 ELSE greatest(capacity - cum_sold, 0) END AS BIGINT) AS available,
       CAST(CASE WHEN capacity = 0 THEN 0 ELSE capacity - cum_sold END AS BIGINT) AS available_signed,
       {occupancy('cum_sold', 'capacity')} AS occupancy_pct,
       CASE WHEN cum_sold > 0 AND cum_revenue IS NOT NULL
            THEN {half_even_ratio('round(cum_revenue * 100)', 'cum_sold')}
            ELSE CAST(0 AS DECIMAL(18,2)) END AS avg_price
FROM j
"""

SALES_VALIDATION_SQL = """
SELECT row_id, list_filter([
    CASE WHEN revenue <> 0 AND sold <> 0
          AND (abs(revenue / sold) < 1000 OR abs(revenue / sold) > 1000000) THEN 'daily_price' END,
    CASE WHEN cum_revenue <> 0 AND cum_sold <> 0
          AND (abs(cum_revenue / cum_sold) < 1000 OR abs(cum_revenue / cum_sold) > 1000000)
         THEN 'total_price' END,
    CASE WHEN occupancy_pct < 0 OR occupancy_pct > 100 THEN 'occupancy' END,
    CASE WHEN available < 0 THEN 'availability' END], lambda x: x IS NOT NULL) AS flags
FROM daily_sales
"""

CAPACITY_ATTACH_SQL = """
SELECT d.row_id, d.show_id, CAST(coalesce(s.capacity, 0) AS BIGINT) AS capacity
FROM daily_sales d LEFT JOIN shows s ON s.show_id = d.show_id
"""

PORTFOLIO_SUMMARY_SQL = f"""
WITH {RESOLVED_LEDGER}
SELECT r.vendor, r.currency, count(DISTINCT r.show_id) AS shows,
       count(DISTINCT upper(trim(s.artist, ' \t\n\r'))) AS artists,
       count(DISTINCT upper(trim(s.venue, ' \t\n\r'))) AS venues,
       CAST(sum(coalesce(r.sold, 0)) AS BIGINT) AS tickets,
       CAST(sum(coalesce(r.revenue, 0)) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(CASE WHEN r.sale_date = DATE '2025-12-01' THEN coalesce(r.sold, 0) ELSE 0 END) AS BIGINT)
         AS today_tickets,
       CAST(sum(CASE WHEN r.sale_date = DATE '2025-12-01' THEN coalesce(r.revenue, 0) ELSE 0 END)
            AS DECIMAL(18,2)) AS today_revenue
FROM resolved r LEFT JOIN shows s ON s.show_id = r.show_id
GROUP BY r.vendor, r.currency
"""

FEED_UNION_SQL = """
SELECT 'snapshot' AS feed, show_id, vendor, captured_at, CAST(NULL AS BIGINT) AS sold,
       CAST(NULL AS DECIMAL(18,2)) AS revenue, cum_sold, cum_revenue, currency FROM snapshots
UNION ALL
SELECT 'ledger' AS feed, show_id, vendor, captured_at, sold, revenue, cum_sold, cum_revenue, currency
FROM daily_sales
"""

LEDGER_CONSISTENCY_CHECK_SQL = """
WITH checked AS (
  SELECT d.row_id, d.show_id, d.sale_date, d.sold, d.cum_sold, d.final_sold,
         CAST(s.show_ts AS DATE) AS show_date,
         count(*) OVER (PARTITION BY d.show_id, d.sale_date) AS repeats,
         sum(d.sold) OVER (PARTITION BY d.show_id
                           ORDER BY d.sale_date ASC NULLS FIRST, d.row_id ASC NULLS FIRST
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM daily_sales d LEFT JOIN shows s ON s.show_id = d.show_id),
flagged AS (
  SELECT row_id, show_id, list_filter([
           CASE WHEN repeats > 1 THEN 'repeated_day' END,
           CASE WHEN cum_sold IS DISTINCT FROM running THEN 'cum_mismatch' END,
           CASE WHEN sold < 0 THEN 'negative_sold' END,
           CASE WHEN final_sold IS NOT NULL AND sale_date > show_date THEN 'future_final' END],
         lambda x: x IS NOT NULL) AS problems
  FROM checked)
SELECT row_id, show_id, problems FROM flagged WHERE len(problems) > 0
"""


# Every past show is looked up at every lead time of its vendor's upcoming shows.
SALES_PACE_BENCHMARK_SQL = f"""WITH {RESOLVED_LEDGER},
usable AS (
  SELECT show_id, vendor, capacity, CAST(show_ts AS DATE) AS show_date FROM shows WHERE capacity > 0 AND show_ts IS NOT NULL),
rows AS (
  SELECT u.*, r.sale_date, r.cum_sold FROM resolved r JOIN usable u ON r.show_id = u.show_id),
upcoming AS (
  SELECT show_id, vendor, capacity, show_date - DATE '2026-02-01' AS lead_days, max_by(cum_sold, sale_date) AS cum_sold
  FROM rows WHERE show_date >= DATE '2026-02-01' AND sale_date <= DATE '2026-02-01' GROUP BY ALL),
leads AS (SELECT DISTINCT vendor, lead_days FROM upcoming),
then_full AS (
  SELECT l.vendor, l.lead_days, r.show_id, 100.0 * CAST(max_by(r.cum_sold, r.sale_date) AS DOUBLE) / r.capacity AS pct
  FROM leads l JOIN rows r ON r.vendor = l.vendor AND r.show_date < DATE '2026-02-01' AND r.sale_date <= r.show_date - CAST(l.lead_days AS INTEGER)
  GROUP BY l.vendor, l.lead_days, r.show_id, r.capacity),
peers AS (SELECT vendor, lead_days, count(*) AS peers, avg(pct) AS peer_pct FROM then_full GROUP BY ALL)
SELECT u.show_id, u.vendor, u.lead_days, {occupancy('u.cum_sold', 'u.capacity')} AS occupancy_pct,
       coalesce(p.peers, 0) AS peers, p.peer_pct
FROM upcoming u LEFT JOIN peers p ON p.vendor = u.vendor AND p.lead_days = u.lead_days"""
