"""Show matching on small made-up catalogues."""

import datetime as dt

import pytest

from boxoffice.operators import matching as M
from boxoffice.sources.html import parse_page

DAY = dt.date(2026, 1, 10)
SHOWS = [  # show_id, artist, venue, show_ts, status
    ("s1", "Luna Park", "Teatro Sur", dt.datetime(2026, 2, 1, 21), "activo"),
    ("s2", "LUNA  PARK", "Teatro Norte", dt.datetime(2026, 2, 5, 21), "Activo "),
    ("s3", "Luna Park", "Teatro Norte", dt.datetime(2026, 3, 5, 21), "activo"),
    ("s4", "Luna Park", "Arena", dt.datetime(2026, 1, 2, 21), "activo"),
    ("s5", "Solo Uno", "Arena", dt.datetime(2026, 2, 2, 21), "activo"),
    ("s6", "Solo Uno", "Arena", dt.datetime(2026, 1, 2, 21), "activo"),
    ("s7", "Cerrado", "Arena", dt.datetime(2026, 2, 2, 21), "inactivo"),
    ("s8", "Sin Fecha", None, None, "activo"),
]
TITLES = [  # title, artist, venue, show_date
    ("venue", "luna park", "TEATRO NORTE", None),
    ("date", "Luna Park", "Elsewhere", dt.date(2026, 3, 5)),
    ("past venue", "Luna Park", "Arena", None),
    ("only one left", "solo uno", None, None),
    ("closed", "Cerrado", "Arena", None),
    ("undated", "Sin Fecha", None, None),
    ("no artist", None, "Arena", None),
]


@pytest.fixture
def tables(spark):
    shows = spark.createDataFrame(
        [(i, "v", a, v, t, s, 100, dt.datetime(2025, 1, 1)) for i, a, v, t, s in SHOWS],
        "show_id string, vendor string, artist string, venue string, show_ts timestamp_ntz, status string, "
        "capacity bigint, created_at timestamp")
    titles = spark.createDataFrame([("v", *t) for t in TITLES],
                                   "vendor string, title string, artist string, venue string, show_date date")
    return titles, shows


def test_unambiguous_match(tables):
    titles, shows = tables
    # Two captures of a page are two equal observations, which don't make a show ambiguous.
    rows = M.match_unambiguous(titles.unionByName(titles), shows, DAY).select("title", "show_id", "outcome").collect()
    assert len(rows) == 2 * len(TITLES)
    assert {r[0]: (r[1], r[2]) for r in rows} == {
        "venue": ("s2", "matched"), "date": ("s3", "matched"), "past venue": (None, "ambiguous"),
        "only one left": ("s5", "matched"), "closed": (None, "unmatched"), "undated": (None, "unmatched"),
        "no artist": (None, "unmatched")}


def test_tiered_match(tables):
    titles, shows = tables
    more = titles.sparkSession.createDataFrame([("v", "part", "Luna", None, None), ("w", "other vendor", "Luna Park", None, None)],
                                               titles.schema)
    rows = M.match_tiered(titles.unionByName(more), shows).select("title", "show_id", "tier").collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == {
        "venue": ("s3", 1), "date": ("s3", 2), "past venue": ("s4", 1), "only one left": ("s5", 2), "closed": ("s7", 1),
        "undated": ("s8", 2), "no artist": (None, None), "part": ("s3", 3), "other vendor": (None, None)}


def test_nested_tables_keep_the_outer_rows():
    page = parse_page("<table><tr><th>a<th>b<tr><td>1<td><table><tr><th>x<tr><td>9</table></td>"
                      "<tr><td>2<td>3</table>")
    assert [(t["headers"], t["rows"]) for t in page["tables"]] == [(["a", "b"], [["1", "x9"], ["2", "3"]]), (["x"], [["9"]])]


def test_options_without_end_tags():
    page = parse_page("<select><option value=1>One<option value=2>Two</select><p>text</p><option value=3>Three")
    assert [(o["value"], o["text"]) for o in page["options"]] == [("1", "One"), ("2", "Two"), ("3", "Three")]


def test_similar_shows_equal_a_search_of_all_pairs(spark):
    artists = ["Los Faro", "LOS FARO DEL SUR", "faro", "Los", "Luna 100%", "luna roja", None, "Losa"]
    day = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    shows = [{"show_id": f"s{k:02}", "vendor": "ab"[k % 2], "artist": artists[k % 8], "created_at": day + dt.timedelta(days=k % 5)} for k in range(60)]
    observed = [("a", f"t{k}", name) for k, name in enumerate([" los faro ", "Luna 100% mas", "LOS x", "%", " ", None, "faro"])] + [("b", "t", "luna roja")]
    schema = "show_id string, vendor string, artist string, created_at timestamp, venue string, show_ts timestamp_ntz, status string, capacity long"
    catalogue = spark.createDataFrame([(s["show_id"], s["vendor"], s["artist"], s["created_at"], None, None, None, None) for s in shows], schema)
    expected = []
    for vendor, title, artist in observed:
        name = (artist or "").strip().lower()
        fits = [s for s in shows if name and s["vendor"] == vendor and name.split()[0] in (s["artist"] or "").lower()]
        fits.sort(key=lambda s: (-s["created_at"].timestamp(), s["show_id"]))
        expected += [(title, rank, s["show_id"], name in s["artist"].lower()) for rank, s in enumerate(fits[:5], 1)]
    obs = spark.createDataFrame(observed, "vendor string, title string, artist string")
    found = [(row["title"], row["rank"], row["show_id"], row["whole_name"]) for row in M.similar_shows(obs, catalogue).collect()]
    assert sorted(found) == sorted(expected) and len(found) > 15
