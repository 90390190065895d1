"""Reference SQL (DuckDB) for the catalogue jobs."""

from .catalog import COUNTRY_CITIES

PERFORMANCE_ROLLUP_SQL = """
WITH s AS (SELECT upper(trim(venue, ' \t\n\r')) AS venue, upper(trim(artist, ' \t\n\r')) AS artist FROM shows)
SELECT venue, artist, 2 AS level, count(*) AS performances FROM s GROUP BY venue, artist
UNION ALL
SELECT venue, NULL, 1, count(*) FROM s GROUP BY venue
UNION ALL
SELECT NULL, NULL, 0, count(*) FROM s
"""

UPCOMING_SHOWS_SQL = """
SELECT show_id, vendor, show_ts FROM shows WHERE CAST(show_ts AS DATE) >= DATE '2025-12-01'
"""

VENDOR_ACTIVE_SHOWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY show_ts, show_id) AS INTEGER) AS seq, show_id, artist, venue, show_ts
FROM shows
WHERE vendor = 'boleteria_sur' AND lower(trim(status, ' \t\n\r')) = 'activo'
  AND CAST(show_ts AS DATE) >= DATE '2025-12-01'
"""

EXCLUDED_TITLE_FILTER_SQL = """
SELECT DISTINCT t.vendor, t.title FROM snapshots t
WHERE NOT EXISTS (SELECT 1 FROM exclusions e WHERE length(e.phrase) > 0
                  AND contains(lower(t.title), lower(e.phrase)))
"""

TRACKED_ARTIST_FILTER_SQL = """
SELECT s.show_id, s.artist FROM shows s
WHERE length(lower(trim(s.artist, ' \t\n\r'))) > 0 AND EXISTS (
  SELECT 1 FROM artists a
  WHERE length(lower(trim(a.name, ' \t\n\r'))) > 0
    AND (contains(lower(trim(a.name, ' \t\n\r')), lower(trim(s.artist, ' \t\n\r')))
         OR contains(lower(trim(s.artist, ' \t\n\r')), lower(trim(a.name, ' \t\n\r')))))
"""

TRACKABLE_SHOWS_SQL = """
SELECT show_id, days_since FROM (
  SELECT show_id,
         CAST(floor(date_diff('microsecond', show_ts, TIMESTAMP '2025-12-01 12:00:00') / 86400000000.0)
              AS BIGINT) AS days_since
  FROM shows
  WHERE length(trim(artist, ' \t\n\r')) > 0 AND show_ts IS NOT NULL)
WHERE days_since BETWEEN -60 AND 30
"""

CATALOG_UPSERT_JOB_SQL = """
WITH latest AS (
  SELECT show_id, vendor AS obs_vendor, capacity AS obs_capacity FROM (
    SELECT *, row_number() OVER (PARTITION BY show_id
                                 ORDER BY captured_at DESC, ingested_at DESC, capture_id DESC) AS rn
    FROM snapshots WHERE show_id IS NOT NULL)
  WHERE rn = 1)
SELECT coalesce(s.show_id, l.show_id) AS show_id, coalesce(s.vendor, l.obs_vendor) AS vendor,
       CAST(CASE WHEN s.show_id IS NULL THEN l.obs_capacity
                 WHEN l.obs_capacity > 0 THEN l.obs_capacity
                 ELSE s.capacity END AS BIGINT) AS capacity,
       s.show_id IS NULL AS created
FROM shows s FULL OUTER JOIN latest l ON s.show_id = l.show_id
"""

# Each country's city list as a DuckDB list, built from the same constant the job uses.
_CITY_LISTS = ("CASE country " + " ".join(
    f"WHEN '{country}' THEN [{', '.join(repr(n) for n in names)}]" for country, names in sorted(COUNTRY_CITIES.items()))
    + " ELSE []::VARCHAR[] END")

CITY_DERIVATION_SQL = f"""
WITH v AS (
  SELECT show_id, city, venue,
         list_filter({_CITY_LISTS}, lambda c: contains(lower(strip_accents(coalesce(venue, ''))),
                                                     lower(strip_accents(c))))[1] AS keyword,
         trim(regexp_extract(venue, '^.*(?:,| - )(.*)$', 1), ' \t\n\r') AS suffix
  FROM shows),
s AS (
  SELECT *, length(suffix) >= 3 AND NOT regexp_full_match(suffix, '[\\d\\s.,-]+') AS suffix_ok FROM v)
SELECT show_id,
       CASE WHEN city IS NOT NULL THEN trim(city, ' \t\n\r') WHEN keyword IS NOT NULL THEN keyword
            WHEN suffix_ok THEN suffix END AS city,
       CASE WHEN city IS NOT NULL THEN 'kept' WHEN keyword IS NOT NULL THEN 'keyword'
            WHEN suffix_ok THEN 'suffix' ELSE 'none' END AS source
FROM s
"""
