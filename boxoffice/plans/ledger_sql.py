"""Reference SQL (DuckDB) for the snapshot ledger and snapshot analytics jobs."""

from .sql_parts import (COMPUTED_LEDGER, DAILY_DELTAS, RESOLVED_LEDGER, business_day, daily_deltas, half_even_div,
                        occupancy)

SNAPSHOT_DAILY_DELTAS_SQL = f"""
WITH {DAILY_DELTAS}
SELECT show_id, sale_date, sold, revenue, cum_sold, cum_revenue, first_observation FROM days
"""

SNAPSHOT_LEDGER_JOB_SQL = f"""
WITH {COMPUTED_LEDGER}, {RESOLVED_LEDGER}
SELECT coalesce(c.show_id, r.show_id) AS show_id, coalesce(c.sale_date, r.sale_date) AS sale_date,
       CASE WHEN c.show_id IS NOT NULL THEN c.vendor ELSE r.vendor END AS vendor,
       CASE WHEN c.show_id IS NOT NULL THEN c.captured_at ELSE r.captured_at END AS captured_at,
       CASE WHEN c.show_id IS NOT NULL THEN c.sold ELSE r.sold END AS sold,
       CASE WHEN c.show_id IS NOT NULL THEN c.revenue ELSE r.revenue END AS revenue,
       CASE WHEN c.show_id IS NOT NULL THEN c.cum_sold ELSE r.cum_sold END AS cum_sold,
       CASE WHEN c.show_id IS NOT NULL THEN c.cum_revenue ELSE r.cum_revenue END AS cum_revenue,
       CASE WHEN c.show_id IS NOT NULL THEN c.available ELSE r.available END AS available,
       CASE WHEN c.show_id IS NOT NULL THEN c.occupancy_pct ELSE r.occupancy_pct END AS occupancy_pct,
       CASE WHEN c.show_id IS NOT NULL THEN c.currency ELSE r.currency END AS currency
FROM computed c FULL OUTER JOIN resolved r ON c.show_id = r.show_id AND c.sale_date = r.sale_date
"""

# One snapshot row per capture_id: the latest ingested_at, then the greatest cum_sold,
# then the remaining columns in table order.
ONE_SNAPSHOT_PER_CAPTURE = """one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY capture_id
        ORDER BY ingested_at DESC, cum_sold DESC NULLS LAST, show_id DESC NULLS LAST, vendor DESC,
                 title DESC, captured_at DESC, refresh_date DESC NULLS LAST, cum_revenue DESC NULLS LAST,
                 capacity DESC NULLS LAST, currency DESC) AS rn
    FROM snapshots)
  WHERE rn = 1)"""

BUSINESS_DAY_ASSIGNMENT_SQL = f"""
WITH {ONE_SNAPSHOT_PER_CAPTURE}
SELECT capture_id, show_id, {business_day()} AS sale_date, refresh_date IS NOT NULL AS from_refresh FROM one
"""

SALES_ESTIMATION_SQL = f"""
WITH {ONE_SNAPSHOT_PER_CAPTURE}
SELECT capture_id,
       CAST(CASE WHEN cum_sold IS NULL AND cum_revenue IS NOT NULL THEN floor(cum_revenue / 50000)
                 ELSE cum_sold END AS BIGINT) AS cum_sold,
       CAST(CASE WHEN cum_revenue IS NULL AND cum_sold IS NOT NULL THEN cum_sold * 35000
                 ELSE cum_revenue END AS DECIMAL(18,2)) AS cum_revenue,
       (cum_revenue IS NULL AND cum_sold IS NOT NULL) OR (cum_sold IS NULL AND cum_revenue IS NOT NULL)
           AS estimated
FROM one
"""

PREVIOUS_ROW_ASOF_SQL = f"""
WITH {ONE_SNAPSHOT_PER_CAPTURE}, {RESOLVED_LEDGER},
days AS (SELECT capture_id, show_id, {business_day()} AS day FROM one WHERE show_id IS NOT NULL),
earlier AS (
  SELECT d.capture_id, r.sale_date, r.cum_sold, r.cum_revenue,
         row_number() OVER (PARTITION BY d.capture_id ORDER BY r.sale_date DESC) AS rn
  FROM days d JOIN resolved r ON r.show_id = d.show_id AND r.sale_date < d.day)
SELECT d.capture_id, e.sale_date AS prev_date, e.cum_sold AS prev_cum_sold, e.cum_revenue AS prev_cum_revenue
FROM days d LEFT JOIN earlier e ON e.capture_id = d.capture_id AND e.rn = 1
"""

SNAPSHOT_QUARANTINE_SQL = """
SELECT capture_id, show_id,
       CASE WHEN show_id IS NULL THEN 'no_show'
            WHEN cum_sold IS NULL THEN 'no_sold'
            WHEN cum_sold < 0 OR cum_revenue < 0 THEN 'negative'
            WHEN capacity > 0 AND cum_sold > capacity THEN 'oversold'
            WHEN row_number() OVER (PARTITION BY capture_id, show_id, vendor, title, captured_at, refresh_date,
                                                 cum_sold, cum_revenue, capacity, currency, ingested_at) > 1
                 THEN 'repeat' END AS reason
FROM snapshots
"""

LATE_SNAPSHOT_IMPACT_SQL = f"""
WITH early AS (SELECT * FROM snapshots WHERE ingested_at <= TIMESTAMPTZ '2026-02-01 00:00:00+00'),
{daily_deltas("early", "b_")}, {daily_deltas("snapshots", "a_")}
SELECT coalesce(b.show_id, a.show_id) AS show_id, coalesce(b.sale_date, a.sale_date) AS sale_date,
       b.sold AS before_sold, a.sold AS after_sold, b.cum_sold AS before_cum_sold, a.cum_sold AS after_cum_sold
FROM b_days b FULL OUTER JOIN a_days a ON a.show_id = b.show_id AND a.sale_date = b.sale_date
WHERE b.show_id IS NULL OR a.show_id IS NULL
   OR b.sold IS DISTINCT FROM a.sold OR b.revenue IS DISTINCT FROM a.revenue
   OR b.cum_sold IS DISTINCT FROM a.cum_sold OR b.cum_revenue IS DISTINCT FROM a.cum_revenue
"""

# The recurrence as stated, day by day: a recursive walk over each show's days, with the
# price kept in whole cents truncated toward zero.
REVENUE_EXTRAPOLATION_SQL = f"""
WITH RECURSIVE {DAILY_DELTAS},
ordered AS (
  SELECT show_id, sale_date, cum_sold, cum_revenue,
         row_number() OVER (PARTITION BY show_id ORDER BY sale_date) AS k,
         lag(cum_revenue) OVER (PARTITION BY show_id ORDER BY sale_date) AS prev_revenue
  FROM days),
chain AS (
  SELECT show_id, k, sale_date, cum_sold, CAST(coalesce(cum_revenue, 0) AS DECIMAL(18,2)) AS est,
         true AS anchor
  FROM ordered WHERE k = 1
  UNION ALL
  SELECT o.show_id, o.k, o.sale_date, o.cum_sold,
         CASE WHEN o.prev_revenue IS NULL OR o.prev_revenue = 0
                   THEN CAST(coalesce(o.cum_revenue, 0) AS DECIMAL(18,2))
              WHEN c.cum_sold = 0 OR c.est IS NULL THEN NULL
              ELSE CAST(CAST(o.cum_sold * (sign(CAST(c.est * 100 AS HUGEINT)) * sign(c.cum_sold)
                                            * (abs(CAST(c.est * 100 AS HUGEINT)) // abs(c.cum_sold)))
                             AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END,
         o.prev_revenue IS NULL OR o.prev_revenue = 0
  FROM chain c JOIN ordered o ON o.show_id = c.show_id AND o.k = c.k + 1)
SELECT show_id, sale_date, est AS est_revenue, anchor FROM chain
"""

VENDOR_DAILY_REVENUE_SQL = f"""
WITH {COMPUTED_LEDGER}
SELECT vendor, currency, sale_date, count(DISTINCT show_id) AS shows, CAST(sum(sold) AS BIGINT) AS tickets,
       CAST(sum(coalesce(revenue, 0)) AS DECIMAL(18,2)) AS revenue
FROM computed GROUP BY vendor, currency, sale_date
"""

CHANGE_PLAN_SQL = f"""
WITH {COMPUTED_LEDGER}, {RESOLVED_LEDGER}
SELECT c.show_id, c.sale_date,
       CASE WHEN r.show_id IS NULL THEN 'insert'
            WHEN c.sold IS NOT DISTINCT FROM r.sold AND c.revenue IS NOT DISTINCT FROM r.revenue
             AND c.cum_sold IS NOT DISTINCT FROM r.cum_sold
             AND c.cum_revenue IS NOT DISTINCT FROM r.cum_revenue THEN 'skip'
            ELSE 'update' END AS action,
       r.sold AS old_sold, c.sold AS new_sold, r.cum_sold AS old_cum_sold, c.cum_sold AS new_cum_sold
FROM computed c LEFT JOIN resolved r ON c.show_id = r.show_id AND c.sale_date = r.sale_date
"""

SNAPSHOT_VS_LEDGER_RECONCILIATION_SQL = f"""
WITH {COMPUTED_LEDGER}, {RESOLVED_LEDGER}
SELECT coalesce(c.show_id, r.show_id) AS show_id, coalesce(c.sale_date, r.sale_date) AS sale_date,
       CASE WHEN c.show_id IS NOT NULL AND r.show_id IS NOT NULL THEN
              CASE WHEN c.cum_sold IS NOT DISTINCT FROM r.cum_sold
                    AND c.cum_revenue IS NOT DISTINCT FROM r.cum_revenue THEN 'both_equal' ELSE 'differs' END
            WHEN c.show_id IS NOT NULL THEN 'snapshot_only' ELSE 'ledger_only' END AS status,
       c.cum_sold - r.cum_sold AS diff_cum_sold
FROM computed c FULL OUTER JOIN resolved r ON c.show_id = r.show_id AND c.sale_date = r.sale_date
"""

HALF_SOLD_DAY_SQL = f"""
WITH {DAILY_DELTAS}
SELECT d.show_id, min(CASE WHEN d.cum_sold * 2 >= s.capacity THEN d.sale_date END) AS half_day,
       CAST(datediff('day', min(CASE WHEN d.cum_sold * 2 >= s.capacity THEN d.sale_date END),
                     CAST(any_value(s.show_ts) AS DATE)) AS INTEGER) AS days_before
FROM days d JOIN shows s ON s.show_id = d.show_id
WHERE s.capacity > 0
GROUP BY d.show_id
"""

OCCUPANCY_LEADERS_SQL = f"""
WITH usable AS (SELECT * FROM snapshots WHERE show_id IS NOT NULL AND cum_sold IS NOT NULL),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY captured_at DESC, ingested_at DESC,
        capture_id DESC, refresh_date DESC, vendor DESC, title DESC, cum_sold DESC, cum_revenue DESC,
        capacity DESC, currency DESC) AS rn
    FROM usable)
  WHERE rn = 1),
occ AS (
  SELECT l.vendor, l.show_id, l.cum_sold,
         CASE WHEN s.capacity > 0 THEN s.capacity WHEN l.capacity > 0 THEN l.capacity END AS cap
  FROM latest l LEFT JOIN shows s ON s.show_id = l.show_id),
ranked AS (
  SELECT vendor, show_id, {occupancy('cum_sold', 'cap')} AS occupancy_pct, cum_sold FROM occ WHERE cap IS NOT NULL)
SELECT vendor, CAST(rank AS INTEGER) AS rank, show_id, occupancy_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY vendor ORDER BY occupancy_pct DESC, cum_sold DESC, show_id) AS rank
  FROM ranked)
WHERE rank <= 10
"""

CAPACITY_ESTIMATION_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY captured_at DESC, ingested_at DESC,
        capture_id DESC, refresh_date DESC, vendor DESC, title DESC, cum_sold DESC, cum_revenue DESC,
        capacity DESC, currency DESC) AS rn
    FROM snapshots WHERE show_id IS NOT NULL)
  WHERE rn = 1)
SELECT l.show_id,
       CAST(CASE WHEN l.capacity > 0 THEN l.capacity WHEN s.capacity > 0 THEN s.capacity
                 ELSE greatest(coalesce(l.cum_sold, 0), 1000) END AS BIGINT) AS capacity,
       CASE WHEN l.capacity > 0 THEN 'reported' WHEN s.capacity > 0 THEN 'catalogue' ELSE 'floor' END AS rule
FROM latest l LEFT JOIN shows s ON s.show_id = l.show_id
"""

VENDOR_FRESHNESS_SQL = """
WITH d AS (
  SELECT vendor, captured_at,
         CAST(floor((epoch_us(ingested_at) - epoch_us(captured_at)) / 1000000) AS BIGINT) AS delay
  FROM (SELECT DISTINCT * FROM snapshots))
SELECT vendor, max(captured_at) AS last_capture, count(*) FILTER (WHERE delay > 86400) AS late,
       max(delay) AS max_delay_s, CAST(quantile_disc(delay, 0.5) AS BIGINT) AS median_delay_s
FROM d GROUP BY vendor
"""

SHOW_HOURLY_SALES_SQL = f"""
WITH usable AS (SELECT DISTINCT * FROM snapshots WHERE show_id IS NOT NULL AND cum_sold IS NOT NULL),
h AS (
  SELECT *, {business_day()} AS sale_date,
         CAST(hour(timezone('UTC', captured_at) - INTERVAL 3 HOUR) AS INTEGER) AS hour FROM usable),
last AS (
  SELECT show_id, sale_date, hour, cum_sold AS last_cum_sold FROM (
    SELECT *, row_number() OVER (PARTITION BY show_id, sale_date, hour
                                 ORDER BY captured_at DESC, ingested_at DESC, capture_id DESC) AS rn FROM h)
  WHERE rn = 1)
SELECT show_id, sale_date, hour, last_cum_sold,
       last_cum_sold - lag(last_cum_sold) OVER (PARTITION BY show_id ORDER BY sale_date, hour) AS sold_in_hour
FROM last
"""


SNAPSHOT_GAPS_SQL = f"""WITH {DAILY_DELTAS},
seen AS (
  SELECT show_id, sale_date, cum_sold, lag(sale_date) OVER w AS last_date, lag(cum_sold) OVER w AS last_sold
  FROM days WINDOW w AS (PARTITION BY show_id ORDER BY sale_date))
SELECT show_id, CAST(last_date + 1 AS DATE) AS gap_start, CAST(sale_date - 1 AS DATE) AS gap_end,
       CAST(sale_date - last_date - 1 AS INTEGER) AS days, cum_sold - last_sold AS sold
FROM seen WHERE sale_date - last_date > 1"""
