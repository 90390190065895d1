"""Periodic runs compared with a search over all periods, on made-up texts."""

from __future__ import annotations

import random

from boxoffice.llm.periodic_runs import periodic_runs, run_figures


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        place = 0
        while place + period < len(words):
            end = place
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - place + period >= max(12, 2 * period):
                found.setdefault((place, end - place + period), period)
            place = end + 1
    return sorted(((*run, period) for run, period in found.items()), key=lambda run: (run[0], run[2]))


def made_up_texts():
    random.seed(11)
    texts = [None, "", " \t\n ", "one", "a " * 12, "A a " * 6, "x\n" * 5000, "b c\t" * 5 + "b", "word"]
    for _ in range(300):
        words = random.choices("abcde"[: random.randint(1, 5)], k=random.randint(1, 60))
        begin, period = random.randrange(len(words)), random.randint(1, 12)
        words = [word if k < begin else words[begin + (k - begin) % period] for k, word in enumerate(words)] if begin + period < len(words) else words
        texts.append(" ".join(words * random.randint(1, 3)))
    return [*texts, texts[-1]]


def test_runs_equal_a_search_over_all_periods(spark):
    texts = made_up_texts()
    rows = [(k if k % 50 else None, text, k, "kept") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs long, collapsed string").repartition(3)
    expected = []
    for doc, text, *_ in rows:
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected.append((str(doc), len(words), runs, " ".join(word for k, word in enumerate(words) if k not in dropped)))
    found = [(str(row["doc_id"]), row["n_words"], [tuple(run) for run in row["runs"]], row["collapsed"]) for row in periodic_runs(docs).collect()]
    assert sorted(found) == sorted(expected)
    assert sum(bool(runs) for _, _, runs, _ in expected) > 50


def test_longest_run_and_ties(spark):
    pair = " ".join(["a"] * 12 + ["x"] + ["b", "c"] * 6)
    row = run_figures(spark.createDataFrame([(1, pair)], "doc_id long, text string")).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (2, 0, 12, 1, 12000)
    row = run_figures(spark.createDataFrame([(1, None)], "doc_id long, text string")).first()
    assert (row["n_runs"], row["start"], row["exponent_milli"]) == (0, None, None) and row["runs_sha256"] and row["collapsed_sha256"]
    assert run_figures(spark.createDataFrame([], "doc_id long, text string")).collect() == []
