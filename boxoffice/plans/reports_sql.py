"""Reference SQL (DuckDB) for the report-row jobs."""

LAYOUT_FIELDS_SQL = """
SELECT capture_id, table_no, row_no,
       trim(cells[1], ' \t\n\r') AS date_text, trim(cells[2], ' \t\n\r') AS sold_text,
       trim(cells[3], ' \t\n\r') AS amount_text, trim(cells[4], ' \t\n\r') AS cum_sold_text,
       trim(cells[5], ' \t\n\r') AS cum_amount_text
FROM report_rows
WHERE lower(trim(section, ' \t\n\r')) = 'daily cum' AND len(cells) >= 5
  AND NOT list_bool_and(list_transform(cells, lambda c: trim(c, ' \t\n\r') = ''))
"""

REPORT_ROW_CLASSES_SQL = """
WITH r AS (
  SELECT DISTINCT ON (capture_id, table_no, row_no) capture_id, table_no, row_no, headers,
         list_filter(cells, lambda c: trim(c, ' \t\n\r') <> '')[1] AS first_cell
  FROM report_rows),
kinds AS (
  SELECT capture_id, table_no,
         bool_or(list_bool_or(list_transform(headers, lambda h:
           contains(lower(strip_accents(h)), 'monto') OR contains(lower(strip_accents(h)), 'recaudacion')
           OR contains(lower(strip_accents(h)), 'total') OR contains(lower(strip_accents(h)), '$'))))
           AS amount
  FROM r GROUP BY capture_id, table_no)
SELECT r.capture_id, r.table_no, r.row_no,
       CASE WHEN lower(trim(r.first_cell, ' \t\n\r')) = 'total' THEN 'total'
            WHEN starts_with(lower(trim(r.first_cell, ' \t\n\r')), 'subtotal') THEN 'subtotal'
            ELSE 'detail' END AS row_class,
       CASE WHEN k.amount THEN 'amount' ELSE 'quantity' END AS table_kind
FROM r JOIN kinds k USING (capture_id, table_no)
"""
