"""Removal of repeated passages compared with a table of all windows, on made-up texts."""

from __future__ import annotations

import random

import pytest

from boxoffice.llm.repeated_passages import SuffixAutomaton, without_repeats


def made_up_rows():
    """Texts put together from passages that several of them share, with changed words and other white space."""
    random.seed(5)
    passages = [random.choices("abcdefgh", k=random.randint(3, 40)) for _ in range(12)] + [["x"] * 30, ["x", "y"] * 12]
    rows = [(900, None), (901, ""), (902, "a b"), (None, " ".join(passages[0] * 2)), (None, " ".join(passages[0] * 2))]
    for k in range(150):
        words = [word for passage in random.choices(passages, k=random.randint(1, 4)) for word in passage]
        if k % 3:
            words[random.randrange(len(words))] = random.choice("abAB")
        rows.append((random.randrange(120), random.choice([" ", "\n", "\t "]).join(words)))
    return [*rows, rows[-1]]


def plain_removal(rows, window):
    first = {}
    order = [(float("inf") if doc is None else doc, (text or "").split()) for doc, text in rows]
    for doc, words in order:
        for k in range(len(words) - window + 1):
            key = tuple(words[k : k + window])
            first[key] = min(first.get(key, doc), doc)
    expected = []
    for (doc, words), (own, _) in zip(order, rows, strict=True):
        gone = {k + j for k in range(len(words) - window + 1) if first[tuple(words[k : k + window])] < doc for j in range(window)}
        expected.append((str(own), len(words), len(gone), " ".join(word for k, word in enumerate(words) if k not in gone)))
    return sorted(expected)


@pytest.mark.parametrize(("window", "shard_words"), [(10, 100_000), (10, 40), (7, 300)])
def test_removal_equals_a_table_of_all_windows(spark, window, shard_words):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, "same", 3) for row in rows], "doc_id long, text string, key string, row long").repartition(4)
    found = sorted((str(row["doc_id"]), row["n_words"], row["n_removed"], row["clean_text"]) for row in without_repeats(docs, window, shard_words).collect())
    expected = plain_removal(rows, window)
    assert found == expected
    assert sum(row[2] > 0 for row in expected) > 30


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_automaton_names_the_first_owner():
    automaton = SuffixAutomaton()
    texts = [b"a b c d".split(), b"x b c d e".split(), b"b c d e".split()]
    for owner, words in enumerate(texts):
        automaton.add(words, owner)
    assert [automaton.first_owners(words, 3) for words in texts] == [[0, 0], [1, 0, 1], [0, 1]]
