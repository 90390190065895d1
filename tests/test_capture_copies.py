"""A capture_id stored more than once, even with differing copies, resolves to one row
chosen the same way whatever the order of the input rows."""

from __future__ import annotations

import datetime as dt

from boxoffice.operators import dashboards as D
from boxoffice.plans.captures import parsed_pages, quarantine_problems, resolved_widget_pages
from boxoffice.sources.widgets import MAY_HOLD_WIDGETS
from boxoffice.sources.tables import SCHEMAS

UTC = dt.timezone.utc

# Made-up captures: c1 twice as different kinds, c2 twice with different bodies and the
# same time, c3 repeated exactly.
GOOD = "<table><tr><th>a</th><th>b</th></tr><tr><td>1</td><td>2</td></tr></table>"
SHORT = "<table><tr><th>a</th><th>b</th></tr><tr><td>1</td></tr></table>"
ROWS = [
    ("c1", "v", "json_report", "u1", dt.datetime(2026, 1, 1, 1, tzinfo=UTC), "{bad"),
    ("c1", "w", "html_report", "u1", dt.datetime(2026, 1, 1, 2, tzinfo=UTC), GOOD),
    ("c2", "v", "html_report", "u2", dt.datetime(2026, 1, 1, 3, tzinfo=UTC), GOOD),
    ("c2", "v", "html_report", "u2", dt.datetime(2026, 1, 1, 3, tzinfo=UTC), SHORT),
    ("c3", "v", "json_report", "u3", dt.datetime(2026, 1, 1, 4, tzinfo=UTC), "[1"),
    ("c3", "v", "json_report", "u3", dt.datetime(2026, 1, 1, 4, tzinfo=UTC), "[1"),
]


def run(spark, rows):
    caps = spark.createDataFrame(rows, SCHEMAS["captures"]).repartition(3)
    problems = {r["capture_id"]: (r["vendor"], tuple(r["problems"])) for r in quarantine_problems(caps).collect()}
    pages = {r["capture_id"]: (r["vendor"], r["body_hash"])
             for r in parsed_pages(caps, ["html_report"]).collect()}
    return problems, pages


def test_copies_resolve_once_and_deterministically(spark):
    problems, pages = run(spark, ROWS)
    # c1's latest copy is the readable page, so its bad JSON copy does not count.
    assert "c1" not in problems
    assert problems["c3"] == ("v", ("bad_json",))
    assert sorted(pages) == ["c1", "c2"]
    again = run(spark, list(reversed(ROWS)))
    assert again == (problems, pages)
    c2_problem = problems.get("c2")
    assert c2_problem in (None, ("v", ("short_rows",)))


# Made-up dashboard pages: d1's latest copy has no widgets, so the older copy that has
# them must not stand in for it; d2 is stored twice identically.
WIDGETS = '<div><div>Entradas vendidas</div><div class="widget-numbers">10 de 100</div></div>'
DASH = [
    ("d1", "v", "html_report", "u", dt.datetime(2026, 1, 2, 1, tzinfo=UTC), WIDGETS),
    ("d1", "v", "html_report", "u", dt.datetime(2026, 1, 2, 5, tzinfo=UTC), "<p>later, empty</p>"),
    ("d2", "v", "html_report", "u", dt.datetime(2026, 1, 2, 1, tzinfo=UTC), WIDGETS),
    ("d2", "v", "html_report", "u", dt.datetime(2026, 1, 2, 1, tzinfo=UTC), WIDGETS),
]


def test_widget_pages_follow_the_winning_copy(spark):
    caps = spark.createDataFrame(DASH, SCHEMAS["captures"]).repartition(2)
    rows = D.kpi_rows(resolved_widget_pages(caps, MAY_HOLD_WIDGETS)).collect()
    assert [(r["capture_id"], r["sold"]) for r in rows] == [("d2", 10)]
