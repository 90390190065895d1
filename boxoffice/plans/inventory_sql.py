"""Reference SQL (DuckDB) for the sector and channel-series jobs."""

from .sql_parts import RESOLVED_LEDGER, half_even_ratio, local_day, occupancy

SECTOR_NAME_ROLLUP_SQL = f"""
WITH s AS (
  SELECT DISTINCT * FROM sectors),
n AS (
  SELECT vendor, upper(regexp_replace(trim(sector, ' \t\n\r'), '\\s+', ' ', 'g')) AS sector, capture_id,
         sold, capacity, revenue FROM s),
g AS (
  SELECT vendor, sector, count(DISTINCT capture_id) AS captures,
         CAST(sum(coalesce(sold, 0)) AS BIGINT) AS sold,
         CAST(sum(coalesce(capacity, 0)) AS BIGINT) AS capacity,
         CAST(sum(coalesce(revenue, 0)) AS DECIMAL(18,2)) AS revenue
  FROM n GROUP BY vendor, sector)
SELECT vendor, sector, captures, sold, capacity, revenue,
       CASE WHEN sold <> 0 THEN {half_even_ratio('round(revenue * 100)', 'sold')} END AS avg_price
FROM g
"""

SECTOR_INVENTORY_JOB_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM sectors),
g AS (
  SELECT show_id, capture_id, max(captured_at) AS captured_at,
         count(DISTINCT lower(trim(sector, ' \t\n\r'))) AS sectors,
         CAST(sum(coalesce(capacity, 0)) AS BIGINT) AS capacity,
         CAST(sum(coalesce(sold, 0)) AS BIGINT) AS sold,
         CAST(sum(coalesce(available, 0)) AS BIGINT) AS available,
         CAST(sum(coalesce(held, 0)) AS BIGINT) AS held,
         CAST(sum(coalesce(comps, 0)) AS BIGINT) AS comps,
         CAST(sum(coalesce(pending, 0)) AS BIGINT) AS pending,
         CAST(sum(coalesce(in_progress, 0)) AS BIGINT) AS in_progress,
         CAST(sum(coalesce(revenue, 0)) AS DECIMAL(18,2)) AS revenue
  FROM s GROUP BY show_id, capture_id)
SELECT *, {occupancy('sold', 'capacity')} AS occupancy_pct FROM g
"""

CHANNEL_DAILY_SALES_SQL = """
WITH e AS (
  SELECT capture_id, show_id, online, box_office, labels, generate_subscripts(labels, 1) AS i FROM channel_series)
SELECT capture_id, show_id, CAST(i - 1 AS INTEGER) AS pos, labels[i] AS label,
       CAST(coalesce(CASE WHEN i <= len(online) THEN online[i] END, 0) AS BIGINT) AS online,
       CAST(coalesce(CASE WHEN i <= len(box_office) THEN box_office[i] END, 0) AS BIGINT) AS box_office,
       CAST(coalesce(CASE WHEN i <= len(online) THEN online[i] END, 0)
            + coalesce(CASE WHEN i <= len(box_office) THEN box_office[i] END, 0) AS BIGINT) AS sold
FROM e
"""

SECTOR_APPEND_SQL = """
SELECT capture_id, show_id, regexp_replace(trim(sector, ' \t\n\r'), '\\s+', ' ', 'g') AS sector,
       CAST(timezone('UTC', captured_at) AS DATE) AS capture_day, sold, available, revenue
FROM (SELECT DISTINCT * FROM sectors)
"""

TODAY_ROLLFORWARD_SQL = f"""
WITH {RESOLVED_LEDGER},
last AS (
  SELECT capture_id, show_id, captured_at, {local_day('captured_at')} AS day,
         CAST(coalesce(CASE WHEN len(labels) <= len(online) THEN online[len(labels)] END, 0)
              + coalesce(CASE WHEN len(labels) <= len(box_office) THEN box_office[len(labels)] END, 0)
              AS BIGINT) AS sold
  FROM channel_series WHERE len(labels) > 0),
today AS (
  SELECT show_id, day, sold FROM (
    SELECT *, row_number() OVER (PARTITION BY show_id, day ORDER BY captured_at DESC, capture_id DESC) AS rn
    FROM last)
  WHERE rn = 1),
prev AS (
  SELECT t.show_id, t.day, r.cum_sold,
         row_number() OVER (PARTITION BY t.show_id, t.day ORDER BY r.sale_date DESC) AS rn
  FROM today t JOIN resolved r ON r.show_id = t.show_id AND r.sale_date < t.day)
SELECT t.show_id, t.day AS sale_date, t.sold, CAST(coalesce(p.cum_sold, 0) + t.sold AS BIGINT) AS cum_sold
FROM today t LEFT JOIN prev p ON p.show_id = t.show_id AND p.day = t.day AND p.rn = 1
"""
