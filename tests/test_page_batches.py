"""Pages are parsed a few at a time, so that a task's memory does not follow the number of pages it reads."""

from __future__ import annotations

import pandas as pd

from boxoffice.sources import html, widgets


def test_parsed_pages_leave_in_short_batches():
    # Made-up pages, one of them long, one empty and one missing.
    bodies = ["<table><tr><th>a</th></tr><tr><td>1</td></tr></table>"] * 997 + ["<p>" + "x" * (3 << 20), "", None]
    pages = pd.DataFrame({"capture_id": [str(n) for n in range(1000)], "body": bodies})
    for parse in (html._parse_batches, widgets._parse_batches):
        found = list(parse(iter([pages])))
        assert max(map(len, found)) <= 100
        assert [len(rows) for rows in found if "997" in set(rows["capture_id"])] == [1]
        assert pd.concat(found)["capture_id"].tolist() == pages["capture_id"].tolist()


def test_no_pages_give_no_batches():
    empty = pd.DataFrame({"capture_id": [], "body": []}, dtype=object)
    assert list(html.few_pages(iter([empty]))) == []
