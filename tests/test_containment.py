"""Containment matching as equi-joins on substrings, checked against a brute-force
comparison of every pair on small made-up names with odd rows (empty, null, repeated,
accented, one-letter and whole-name matches)."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from boxoffice.operators import matching as M
from boxoffice.plans.catalog import connected_components, duplicate_links

HAY = [("v1", "la marea y su orquesta"), ("v1", "marea"), ("v1", "a"), ("v1", ""), ("v1", None),
       ("v1", "ñandú azul"), ("v1", "la marea y su orquesta"), ("v2", "marea alta"), (None, "marea"),
       ("v2", "aaa")]
NEEDLE = [("v1", "marea"), ("v1", "a"), ("v1", ""), ("v1", None), ("v1", "ñandú"), ("v1", "x"),
          ("v2", "marea"), ("v2", "aa"), ("v2", "aaa"), ("v2", "aaaa"), (None, "marea"), ("v1", "marea")]


def brute_pairs(hay, needle):
    return {(k, h, n) for (k, h), (k2, n) in itertools.product(hay, needle)
            if k is not None and k == k2 and h and n and n in h}


def test_contained_pairs_equal_brute_force(spark):
    h = spark.createDataFrame(HAY, "vendor string, hay string")
    n = spark.createDataFrame(NEEDLE, "vendor string, needle string")
    got = [tuple(r) for r in M.contained_pairs(h, n, ["vendor"]).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_pairs(HAY, NEEDLE)


def test_contained_pairs_random_names(spark):
    rng = random.Random(7)
    words = ["los", "la", "marea", "sol", "a", "ñu", "x", "sol y luna"]
    names = [" ".join(rng.sample(words, rng.randint(1, 3))) for _ in range(60)]
    hay = [("v", s) for s in names]
    needle = [("v", s) for s in names[:30]] + [("v", w) for w in words]
    got = {tuple(r) for r in M.contained_pairs(
        spark.createDataFrame(hay, "vendor string, hay string"),
        spark.createDataFrame(needle, "vendor string, needle string"), ["vendor"]).collect()}
    assert got == brute_pairs(hay, needle)


def test_contained_pairs_without_needles(spark):
    h = spark.createDataFrame(HAY, "vendor string, hay string")
    n = spark.createDataFrame([("v1", "")], "vendor string, needle string")
    assert M.contained_pairs(h, n, ["vendor"]).count() == 0


def brute_clusters(rows):
    """Union-find over every pair of rows, linked as the duplicate rule says."""
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def key(s):
        return None if s is None else s.strip().lower()

    for a, b in itertools.combinations(rows, 2):
        if a[1] != b[1] or a[4] is None or b[4] is None or a[4].date() != b[4].date():
            continue
        art_a, art_b, ven_a, ven_b = key(a[2]), key(b[2]), key(a[3]), key(b[3])
        same = art_a is not None and art_a == art_b
        inside = (art_a is not None and art_b is not None and ven_a is not None and ven_a == ven_b
                  and ((art_b and art_b in art_a) or (art_a and art_a in art_b)))
        if same or inside:
            ra, rb = find(a[0]), find(b[0])
            parent[max(ra, rb)] = min(ra, rb)
    return {r[0]: find(r[0]) for r in rows}


def test_duplicate_clusters_equal_brute_force(spark):
    day = dt.datetime(2026, 3, 1, 21, 0)
    other = dt.datetime(2026, 3, 2, 21, 0)
    rows = [("s01", "v", "La Marea", "Arena", day), ("s02", "v", " la marea ", "Club", day),
            ("s03", "v", "La Marea y su Orquesta", "arena", day), ("s04", "v", "Orquesta", "ARENA", day),
            ("s05", "v", "La Marea", "Arena", other), ("s06", "w", "La Marea", "Arena", day),
            ("s07", "v", None, "Arena", day), ("s08", "v", None, "Arena", day), ("s09", "v", "", "Arena", day),
            ("s10", "v", "", "Arena", day), ("s11", "v", "Sol", None, day), ("s12", "v", "Sol y Luna", None, day),
            ("s13", "v", "Luna", "Domo", None), ("s14", "v", "Luna", "Domo", None),
            ("s15", "v", "marea", "Arena", day), ("s16", "v", "Trio", "Sala", day),
            ("s17", "v", "Trio Norte", "Sala", day), ("s18", "v", "Norte", "Sala", day)]
    shows = spark.createDataFrame(
        [(i, v, a, ven, t, "activo", None, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
         for i, v, a, ven, t in rows],
        "show_id string, vendor string, artist string, venue string, show_ts timestamp_ntz, "
        "status string, capacity bigint, created_at timestamp")
    labels = connected_components(shows.select(shows.show_id.alias("id")), duplicate_links(shows))
    got = {r["id"]: r["label"] for r in labels.collect()}
    assert got == brute_clusters(rows)
    assert got["s03"] == "s01" and got["s04"] == "s01" and got["s13"] == "s13"
