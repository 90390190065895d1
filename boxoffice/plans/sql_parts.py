"""DuckDB SQL fragments shared by the reference SQL of the jobs.

The reference SQL states each job's result independently of Spark, over the same
tables registered as views under their names. These helpers spell out the rules
that DuckDB's built-ins do not match exactly: half-even rounding of exact ratios and
the vendors' business day.
"""

from __future__ import annotations


def half_even_div(n: str, d: str) -> str:
    """n / d rounded half-even to an integer, for integer expressions (d != 0)."""
    an, ad = f"abs({n})", f"abs({d})"
    q, r = f"({an} // {ad})", f"({an} % {ad})"
    up = f"CASE WHEN 2 * {r} > {ad} OR (2 * {r} = {ad} AND {q} % 2 = 1) THEN 1 ELSE 0 END"
    return f"(sign({n}) * sign({d}) * ({q} + {up}))"


def half_even_ratio(num_cents: str, den: str, places: int = 2) -> str:
    """(num_cents / 100) / den rounded half-even to ``places`` decimals, as DECIMAL(18,2);
    ``num_cents`` is an integer count of hundredths."""
    scale = 10 ** places
    return (f"CAST({half_even_div(f'CAST({num_cents} AS HUGEINT) * {scale}', f'CAST({den} AS HUGEINT) * 100')}"
            f" / {scale}.0 AS DECIMAL(18,2))")


def occupancy(cum_sold: str, capacity: str) -> str:
    """100 x cum_sold / capacity, half-even to 2 places; 0 without capacity."""
    ratio = half_even_div(f"CAST({cum_sold} AS HUGEINT) * 10000", f"CAST({capacity} AS HUGEINT)")
    return (f"CAST(CASE WHEN coalesce({capacity}, 0) = 0 THEN 0 "
            f"ELSE CAST({ratio} AS DECIMAL(38,0)) / 100 END AS DECIMAL(9,2))")


def business_day(refresh_date: str = "refresh_date", captured_at: str = "captured_at") -> str:
    return f"coalesce({refresh_date}, CAST(timezone('UTC', {captured_at}) - INTERVAL 3 HOUR AS DATE))"


def local_day(ts: str, hours: int = -3) -> str:
    return f"CAST(timezone('UTC', {ts}) + INTERVAL ({hours}) HOUR AS DATE)"


# Stored ledger with repeated (show, day) rows resolved to the greatest updated_at,
# then row_id.
RESOLVED_LEDGER = """
resolved AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY show_id, sale_date
                                 ORDER BY updated_at DESC, row_id DESC) AS rn
    FROM daily_sales)
  WHERE rn = 1)"""

def daily_deltas(source: str = "snapshots", prefix: str = "") -> str:
    """CTEs ending in ``{prefix}days``: the last usable snapshot of ``source`` per show
    and business day, then the default delta policy."""
    return f"""
{prefix}usable AS (
  SELECT DISTINCT * FROM {source} WHERE show_id IS NOT NULL AND cum_sold IS NOT NULL),
{prefix}dayed AS (
  SELECT *, {business_day()} AS sale_date FROM {prefix}usable),
{prefix}closing AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY show_id, sale_date
        ORDER BY captured_at DESC, ingested_at DESC, capture_id DESC, cum_sold DESC,
                 cum_revenue DESC, capacity DESC, vendor DESC, currency DESC) AS rn
    FROM {prefix}dayed)
  WHERE rn = 1),
{prefix}deltas AS (
  SELECT show_id, sale_date, vendor, captured_at, cum_sold, cum_revenue, currency,
         row_number() OVER w = 1 AS first_observation,
         lag(cum_sold) OVER w AS prev_sold, lag(cum_revenue) OVER w AS prev_revenue
  FROM {prefix}closing WINDOW w AS (PARTITION BY show_id ORDER BY sale_date)),
{prefix}days AS (
  SELECT show_id, sale_date, vendor, captured_at, cum_sold, cum_revenue, currency, first_observation,
         CAST(CASE WHEN first_observation THEN cum_sold
                   ELSE greatest(cum_sold - prev_sold, 0) END AS BIGINT) AS sold,
         CAST(CASE WHEN first_observation THEN cum_revenue
                   WHEN cum_revenue IS NULL OR prev_revenue IS NULL THEN NULL
                   ELSE greatest(cum_revenue - prev_revenue, 0) END AS DECIMAL(18,2)) AS revenue
  FROM {prefix}deltas)"""


# Last usable snapshot per show and business day, then the default delta policy.
DAILY_DELTAS = daily_deltas()

COMPUTED_LEDGER = DAILY_DELTAS + f""",
computed AS (
  SELECT d.show_id, d.sale_date, d.vendor, d.captured_at, d.sold, d.revenue, d.cum_sold, d.cum_revenue,
         CAST(CASE WHEN coalesce(s.capacity, 0) = 0 THEN 0
                   ELSE greatest(coalesce(s.capacity, 0) - d.cum_sold, 0) END AS BIGINT) AS available,
         {occupancy('d.cum_sold', 'coalesce(s.capacity, 0)')} AS occupancy_pct,
         d.currency
  FROM days d LEFT JOIN shows s ON s.show_id = d.show_id)"""
