"""Reference SQL (DuckDB) for the capture inventory jobs."""

CAPTURE_INVENTORY_SQL = """
WITH per AS (
  SELECT vendor, kind, CAST(timezone('UTC', captured_at) AS DATE) AS capture_day, capture_id,
         count(*) AS copies, max(length(body)) AS chars
  FROM captures GROUP BY ALL)
SELECT vendor, kind, capture_day, count(*) AS pages, CAST(sum(copies - 1) AS BIGINT) AS repeats,
       CAST(sum(chars) AS BIGINT) AS body_chars
FROM per GROUP BY vendor, kind, capture_day
"""

LOAD_OUTCOME_REPORT_SQL = """
WITH c AS (
  SELECT vendor, kind, capture_id, arg_max(body, captured_at) AS body FROM captures GROUP BY ALL)
SELECT vendor, kind, count(*) AS processed,
       count(*) FILTER (WHERE CASE WHEN kind = 'json_report' THEN json_valid(body)
                              ELSE contains(body, '</table>') OR contains(body, '</select>') END) AS ok,
       count(*) - count(*) FILTER (WHERE CASE WHEN kind = 'json_report' THEN json_valid(body)
                              ELSE contains(body, '</table>') OR contains(body, '</select>') END) AS failed
FROM c GROUP BY vendor, kind
"""
