"""Training-data operations on small made-up rows with nulls, empty texts, repeats and clashing column names."""

from __future__ import annotations

import itertools
import json
import os
import random

import numpy as np
import pytest

from boxoffice.llm import mixing, neighbours, packing, quality_rules, shuffle_shards, token_files, tool_calls, toxicity
from boxoffice.llm.lattice_scores import Lattice, score_texts
from boxoffice.llm.prefix_tree import PrefixTree
from boxoffice.llm.tokens import WordEncoder, tokenizer_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, slot long, size string, row string"


def made_up_texts() -> list[str | None]:
    random.seed(4)
    words = [f"w{n}" for n in range(3000)]
    base = [" ".join(random.choices(words, k=k)) + "." for k in (3, 4, 5, 60, 120, 200)]
    near = []
    for text in base * 5:
        own = text.split()
        own[random.randrange(len(own))] = "changed"
        near.append(" ".join(own))
    return [None, "", " \n\t", *base, *base[:4], *near, "One Two", "one two", "long " * 6000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, None, ("a", "b", None)[k % 3], 1, 7, "x", "y") for k, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_text(os.environ["TOKENIZER_DIR"])


def test_shards_are_even_and_gapless(docs):
    rows = shuffle_shards.shuffled(docs, 5, bucket_bytes=500).collect()
    assert sorted(row["doc_id"] for row in rows) == sorted(row["doc_id"] for row in docs.collect())
    slots = [sorted(row["slot"] for row in rows if row["shard"] == shard) for shard in range(5)]
    assert all(own == list(range(len(own))) for own in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert shuffle_shards.shuffled(docs.limit(0), 5).count() == 0


def test_mix_meets_targets(docs):
    rows = mixing.mix_plan(docs, block_words=50).collect()
    assert len(rows) == docs.count()
    taken = {}
    for row in rows:
        words = sum(span["words"] for span in row["spans"])
        assert words <= 2 * row["size"]
        source = row["row"]["source"]
        taken[source] = taken.get(source, 0) + words
        assert abs(row["target"]) <= 2 * row["source_size"]
    targets = {row["row"]["source"]: row["target"] for row in rows}
    assert all(abs(taken[source] - target) <= 1 for source, target in targets.items())
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix_plan(docs.limit(0)).count() == 0


def test_every_stretch_of_the_mix_is_near_the_weights(spark):
    rows = [(k, "word " * (5 + k % 30), "a" if k < 900 else "b" if k < 1300 else "c") for k in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    options = {"weights": (5, 2, 1), "share": 0.8, "block_words": 50}
    plan = mixing.mix_plan(docs, **options).collect()
    targets = {row["row"]["source"]: row["target"] for row in plan}
    blocks = sorted((span["slot"], row["row"]["source"], span["words"]) for row in plan for span in row["spans"])
    documents = [(0, row["source"], len(row["text"].split())) for row in mixing.mixed_documents(docs, **options).collect()]
    for mix in (blocks, documents):
        for part in np.array_split(np.arange(len(mix)), 8):
            words = sum(mix[k][2] for k in part)
            for source, target in targets.items():
                share = sum(mix[k][2] for k in part if mix[k][1] == source) / words
                assert abs(share - target / sum(targets.values())) < 0.08


def brute_components(texts, percent=80):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return {k: (len(own), root[k]) for k, own in enumerate(sets)}


def test_prefix_tree_equals_all_pairs():
    random_ = np.random.default_rng(2)
    sets = [np.unique(random_.integers(0, 30, random_.integers(1, 25))).astype(np.uint64) for _ in range(60)]
    tree = PrefixTree(sets)
    for query, own in enumerate(sets):
        similar = [k for k, other in enumerate(sets) if 100 * len(np.intersect1d(own, other)) >= 60 * len(np.union1d(own, other))]
        assert sorted(tree.similar(query, 60)) == similar


def test_quality_counts_and_verdict(spark):
    prose = " ".join(f"word{n}" for n in range(60)) + "."
    texts = [None, "", prose, "a b c a b c", "x\nx\n\n\nx", prose + "\nHome | News | Sport | Shop | Help\nAll rights reserved.",
             "\n".join("Home | News | Sport | Shop | Help %d" % n for n in range(20))]
    rows = quality_rules.judge_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [row["n_repeat_words"] for row in rows[:5]] == [0, 0, 0, 6, 0]
    assert rows[4]["n_dup_lines"] == 2
    assert [row["kept"] for row in rows] == [False, False, True, False, False, True, False]
    assert rows[5]["clean_text"] == prose


def test_long_lines_outweigh_single_phrases_and_separators(spark):
    prose = " ".join(f"word{n}" for n in range(400))
    texts = [f"{prose} privacy policy {prose[::-1]}.", f"one / two / three / four {prose}.", "See our privacy policy. " * 3 + prose[:100],
             "Home / News / Sport / Shop."]
    lines = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "doc_id long, text string")
    rows = quality_rules.judge_documents(lines).orderBy("doc_id").collect()
    assert [row["lost_share"] for row in rows] == [0, 0, 1, 1]
    assert [row["kept"] for row in rows] == [True, True, False, False]


def test_words_encode_like_whole_texts(tokenizer):
    from tokenizers import Tokenizer

    direct, encoder = Tokenizer.from_str(tokenizer), WordEncoder(tokenizer)
    texts = ["", "It's DON'T <|endoftext|>x", "a\xa0b x\x1cy", "Élan, naïve. ÀÉ!!", "12 3.4 , . ,,", "é ́a ΑΣ"]
    ids, bounds = encoder.encode([text.encode() for text in texts])
    for text, a, b in zip(texts, bounds, bounds[1:], strict=False):
        assert ids[a:b].tolist() == direct.encode(text, add_special_tokens=False).ids + [1]


def test_letters_before_punctuation_encode_like_whole_texts(tokenizer):
    from tokenizers import Tokenizer

    direct, encoder = Tokenizer.from_str(tokenizer), WordEncoder(tokenizer)
    # Made up: marks of all kinds, letters whose small form is another kind of letter, special tokens in part and in capitals.
    texts = ["Harbour harbour, HARBOUR!!*** harbour's harbours' (harbour) x_y x_ a` b^~", "\x0b\n  İzmir \u212a \u212b \u1e9eA a× ÷b ÀÖØÞß, ÿŸ",
             "H\u0331 h\u0331, E\u0301. \u0301", "<|endoftext endoftext|> <|ENDOFTEXT|> <|endoftext|>,", " ", "日本。 x。 x\x00 x\x85y. 7, a7,"]
    for _ in range(2):  # with new pieces, then with known ones
        ids, bounds = encoder.encode([text.encode() for text in texts])
        for text, a, b in zip(texts, bounds, bounds[1:], strict=False):
            assert ids[a:b].tolist() == direct.encode(text, add_special_tokens=False).ids + [1]


def test_letters_are_merged_once_in_any_case_and_before_any_mark(tokenizer):
    encoder, merged = WordEncoder(tokenizer), []
    merge = encoder.merge
    encoder.merge = lambda letters: merged.append(letters) or merge(letters)
    encoder.encode([b"Harbour harbour, HARBOUR", b"harbour. harbour!! Harbour;"])
    assert merged == ["harbour"]


def test_token_files_round_trip(spark, docs, tokenizer, tmp_path):
    token_files.write_tokens(docs, f"{tmp_path}/tokens", tokenizer)
    rows = token_files.read_tokens(spark, f"{tmp_path}/tokens").orderBy("doc_id").collect()
    encoder, before = WordEncoder(tokenizer), 0
    for row, text in zip(rows, made_up_texts(), strict=True):
        assert row["ids"] == encoder.encode([(text or "").encode()])[0].tolist()
        assert (row["start"], row["n_tokens"]) == (before, len(row["ids"]))
        before += len(row["ids"])


def test_packing_fills_sequences_without_overlap(docs, tokenizer):
    pieces = packing.token_pieces(docs, tokenizer, 512).select("doc_id", "piece", "length")
    rows = packing.pack(pieces, 512).collect()
    places = sorted((row["sequence_id"], row["offset"], row["length"]) for row in rows)
    for (a, start, length), (b, following, _) in itertools.pairwise(places):
        assert following == (start + length if a == b else 0)
    assert all(start + length <= 512 for _, start, length in places)
    assert len({place[0] for place in places}) <= sum(place[2] for place in places) / 512 * 1.2 + 1


def test_packing_over_many_tasks_leaves_hardly_any_room(spark):
    random.seed(5)
    lengths = [min(100, int(random.lognormvariate(3, 1)) + 1) for _ in range(3000)]
    pieces = spark.createDataFrame([(length, "own") for length in lengths], "length int, row string").repartition(5)
    rows = packing.pack(pieces, 100, most=200).collect()  # sixteen tasks at first
    assert sorted(row["length"] for row in rows) == sorted(lengths)
    places = sorted((row["sequence_id"], row["offset"], row["length"]) for row in rows)
    for (a, start, length), (b, following, _) in itertools.pairwise(places):
        assert following == (start + length if a == b else 0)
    assert all(start + length <= 100 for _, start, length in places)
    assert len({place[0] for place in places}) <= -(-sum(lengths) // 100) + 2
    assert packing.pack(pieces.limit(0), 100).count() == 0


def test_documents_take_the_smallest_gap_that_holds_them():
    sequences, found, left = packing.best_fit(np.array([3, 6, 7, 3]), np.array([9, 4, 6]), 10)
    assert sequences.tolist() == [1, 2, 0, 3] and found.tolist() == [4, 6, 9, 10] and left.tolist() == [2, 1, 0, 7]


def test_lattice_adds_up_all_cuts():
    pieces = {**{f"<0x{byte:02X}>": -9.0 for byte in range(256)}, "▁": -1.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁a": -2.2}
    cuts = [-1 - 2 - 2.5, -1 - 3, -2.2 - 2.5]
    assert Lattice(pieces).log10(["ab"])[0] == pytest.approx(np.log(np.exp(cuts).sum()) / np.log(10))


def test_likelihood_counts_tokens(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        rows = score_texts(docs, docs["doc_id"] % 2 == 0, file.read()).collect()
    for row in rows:
        words = (made_up_texts()[row["doc_id"]] or "").split()
        assert row["n_tokens"] == len(words) + 1 and row["n_known"] <= row["n_tokens"] and row["score"] < 0


def test_pairs_of_terms_can_be_toxic(spark):
    # Made-up labels: neither word is toxic alone.
    rows = [(k, f"{'red' if k & 1 else 'dull'} {'fox' if k & 2 else 'cat'}", int(k & 3 == 3)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    scores = {row["text"]: row["score"] for row in toxicity.score(docs, model).collect()}
    assert scores["red fox"] > 0.7 > max(score for text, score in scores.items() if text != "red fox")
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= row["score"] <= 1 for row in toxicity.score(odd, model).collect())


@pytest.mark.parametrize("other", ["slur lamp", "poem lamp"])
def test_pairs_with_a_word_common_in_clean_texts_can_be_toxic(other):
    # Made-up labels: half of the toxic and half of the clean texts name the group.
    labels = {"insult group": 1, "insult lamp": 0, "poem group": 0, other: 1}
    texts = [toxicity.text_terms(text) for text in labels] * 100
    model = toxicity.fit(texts, np.array([*labels.values()] * 100, float))
    for text, label in labels.items():
        known = np.flatnonzero(np.isin(model.terms, toxicity.text_terms(text)))
        assert (model.margins(known, np.array([0, len(known)]))[0] > 1) == label


def test_neighbours_equal_brute_force_on_few_vectors(spark):
    # Made-up vectors with unusable ones among them.
    random_ = np.random.default_rng(5)
    rows = [(k, random_.normal(size=8).tolist()) for k in range(40)] + [(40, None), (41, [0.0] * 8), (42, [float("nan")] * 8)]
    rows += [(43, rows[3][1])]
    vectors = spark.createDataFrame(rows, "id long, v array<double>")
    found = neighbours.nearest(vectors, vectors.where("id % 10 = 3"), "id", "v", 3, recall=1.0).collect()
    usable = {k: np.array(v) / np.linalg.norm(v) for k, v in rows if k < 40 or k == 43}
    for query in (3, 13, 23, 33, 43):
        near = sorted((k for k in usable if k != query), key=lambda k: (-round(float(usable[k] @ usable[query]), 12), k))[:3]
        assert [row["id"] for row in sorted(found, key=lambda row: row["rank"]) if row["query_id"] == query] == near


def test_every_query_finds_enough_neighbours(spark):
    vectors = spark.createDataFrame([(k, row.tolist()) for k, row in enumerate(np.eye(6, 16))], "id long, v array<double>")
    found = neighbours.nearest(vectors, vectors, "id", "v").collect()
    assert sorted((row["query_id"], row["id"]) for row in found) == [(a, b) for a in range(6) for b in range(6) if a != b]


def test_calls_follow_the_results_they_use(spark):
    # A made-up conversation: b uses a; c and d wait for each other; e lacks its call; f names no tool.
    calls = [("b", "get", '{"x": "${a}"}'), ("a", "get", '{ "x" : "1" }'), ("c", "get", '{"x": "${d}"}'),
             ("d", "get", '{"x": "${c}"}'), ("e", "get", '{"x": "${z}"}'), ("f", "none", "{}"), ("g", "get", '{"x": 5}')]
    rows = [(1, 0, "user", None, None, None), (1, 1, "assistant", "hi", calls, None)]
    rows += [(1, 2, "tool", "done", None, call) for call, *_ in calls]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, "
                                           "calls array<struct<call_id:string,name:string,arguments:string>>, answers string")
    tools = spark.createDataFrame([("get", [("x", "string", True)])], "name string, parameters array<struct<name:string,type:string,required:boolean>>")
    found = {row["call_id"]: row for row in tool_calls.chat_lines(messages, tools).collect() if row["call_id"]}
    assert (found["a"]["step"], found["b"]["step"]) == (1, 2)
    assert {key: row["problem"] for key, row in found.items()} == {
        "a": None, "b": None, "c": "cycle", "d": "cycle", "e": "missing call", "f": "unknown tool", "g": "wrong type"}


def test_calls_with_repeated_and_null_identifiers_stay(spark):
    # A made-up conversation that calls by the same identifier in every turn, in one of them twice.
    def get(key, x):
        return key, "get", f'{{"x":"{x}"}}'

    rows = [(1, 1, "assistant", "", [get("c", "1")], None), (1, 2, "tool", "one", None, "c"),
            (1, 3, "assistant", "", [get("c", "2"), get(None, "3")], None),
            (1, 5, "assistant", "", [get("c", "4"), get("d", "${c}")], None), (1, 5, "assistant", "again", [get("c", "5")], None),
            (1, 6, "tool", "four", None, "c"), (1, 7, "tool", "five", None, "c"), (1, 7, "tool", "d", None, "d")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, "
                                           "calls array<struct<call_id:string,name:string,arguments:string>>, answers string")
    tools = spark.createDataFrame([("get", [("x", "string", True)])], "name string, parameters array<struct<name:string,type:string,required:boolean>>")
    found = [row for row in tool_calls.chat_lines(messages, tools).collect() if row["step"]]
    lines = [(row["turn"], row["step"], json.loads(json.loads(row["line"])["arguments"])["x"], row["problem"]) for row in found]
    assert sorted(lines) == [
        (1, 1, "1", None), (3, 1, "2", "no result, repeated identifier"), (3, 1, "3", "no identifier"),
        (5, 1, "4", "repeated identifier"), (5, 1, "5", "repeated identifier"), (5, 2, "${c}", None)]
    results = [json.loads(row["line"]).get("result") for row in found if row["call_id"] == "c"]
    assert sorted(map(str, results)) == ["None", "five", "four", "one"]
