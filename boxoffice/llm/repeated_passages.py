"""Removal of passages that an earlier document already has.

A word goes if some window of 50 words over it also stands in a document with a smaller id. No pair of documents is
formed, and every window meets only windows that can equal it:

1. Each window is keyed by its ten-word sequence of smallest hash. Neighbouring windows with one key form a
   passage. Equal windows have equal keys, so passages are compared within their key only.
2. Equal passages are counted as one, with the first document that has them. Where all of a key's passages are equal,
   that document is the answer for all their windows.
3. The others form reference shards of bounded size, one for each key. Each shard becomes a suffix automaton whose
   states know the first document that has their words. Passages are streamed through it, and wherever the match is
   at least a window long, the state names the first document with that window.
4. A key with more words than a shard may hold (around a line that very many documents share) is compared by the
   hashes of its single windows instead.

Windows are judged on the input, not on what is left. A null id counts as later than all others; documents of equal
ids take nothing from one another. Null and empty texts have no words. Letter case counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.llm.kept_words import joined
from boxoffice.llm.tokens import small_batches
from boxoffice.llm.wordhash import EXACT_VALUES, hash_words, running_hash, span_hash, text_chunks
from boxoffice.llm.working import kept, working_folder

WINDOW = 50
SHARD_WORDS = 100_000
NO_ID = (1 << 63) - 1
PASSAGES = "array<struct<key: bigint, content: bigint, at: int, windows: int>>"


class SuffixAutomaton:
    """All word sequences of some passages; each state knows the first passage that has its sequences.

    Passages must be added in order, the first document's first.
    """

    def __init__(self) -> None:
        self.steps: list[dict[bytes, int]] = [{}]
        self.links, self.sizes, self.owners = [-1], [0], [-1]

    def _state(self, size: int, owner: int, steps: dict[bytes, int], link: int) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.sizes.append(size)
        self.owners.append(owner)
        return len(self.sizes) - 1

    def _direct(self, state: int, word: bytes) -> int:
        """The state for exactly one word more than ``state``, split off from a longer one where needed."""
        after = self.steps[state][word]
        if self.sizes[after] == self.sizes[state] + 1:
            return after
        split = self._state(self.sizes[state] + 1, self.owners[after], dict(self.steps[after]), self.links[after])
        self.links[after] = split
        while state >= 0 and self.steps[state].get(word) == after:
            self.steps[state][word] = split
            state = self.links[state]
        return split

    def add(self, words: list[bytes], owner: int) -> None:
        last = 0
        for word in words:
            if word in self.steps[last]:
                last = self._direct(last, word)
                continue
            state = self._state(self.sizes[last] + 1, owner, {}, 0)
            while last >= 0 and word not in self.steps[last]:
                self.steps[last][word] = state
                last = self.links[last]
            if last >= 0:
                self.links[state] = self._direct(last, word)
            last = state

    def first_owners(self, words: list[bytes], window: int) -> list[int]:
        """The first owner of each window of ``words``, which must have been added."""
        state = matched = 0
        owners = []
        for word in words:
            while state and word not in self.steps[state]:
                state = self.links[state]
                matched = self.sizes[state]
            if word in self.steps[state]:
                state, matched = self.steps[state][word], matched + 1
            while self.sizes[self.links[state]] >= window:  # the match beyond a window doesn't matter
                state = self.links[state]
            matched = min(matched, window)
            if matched == window:
                owners.append(self.owners[state])
        return owners


def passages(batch: pa.Array, window: int) -> Iterator[list[np.ndarray]]:
    """For runs of whole texts: each text's number of passages, and the passages' keys, contents, places and windows."""
    gram = max(1, window // 5)
    for _, data, bounds in text_chunks(batch):
        words, first, _, _ = hash_words(data, bounds, EXACT_VALUES)
        sums = running_hash(words)
        count = max(0, len(words) - gram + 1)
        keys, width = span_hash(sums, np.arange(count), np.arange(count) + gram), 1
        while width < window - gram + 1:  # smallest hash over a growing number of neighbours
            step = min(width, window - gram + 1 - width)
            keys, width = np.minimum(keys[: max(0, len(keys) - step)], keys[step:]), width + step
        windows = np.maximum(0, np.diff(first) - window + 1)
        texts = np.repeat(np.arange(len(windows)), windows)
        places = np.arange(len(texts)) - np.repeat(np.cumsum(windows) - windows, windows) + first[texts]
        keys = keys[places]
        opens = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1]))[: len(keys)])
        sizes = np.diff(np.append(opens, len(keys)))
        begins = places[opens]
        yield [np.bincount(texts[opens], minlength=len(windows)), keys[opens].view(np.int64),
               span_hash(sums, begins, begins + sizes + window - 1).view(np.int64), begins - first[texts[opens]], sizes]


def with_passages(docs: DataFrame, window: int) -> DataFrame:
    """The documents as written to the shared folder, with a key for each row (row), an order (doc) and their passages."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, *columns = (np.concatenate(parts) for parts in zip(*passages(batch["text"], window), strict=True))
            names = ["key", "content", "at", "windows"]
            values = [pa.array(column, kind) for column, kind in zip(columns, [pa.int64()] * 2 + [pa.int32()] * 2, strict=True)]
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.StructArray.from_arrays(values, names))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text"], lists], ["doc_id", "text", "passages"])

    folder = working_folder(docs.sparkSession, "passages")
    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: cut(small_batches(batches, 5000)), f"doc_id bigint, text string, passages {PASSAGES}")
    found.select(F.monotonically_increasing_id().alias("row"), "*", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc")).write.parquet(folder, compression="zstd")
    return docs.sparkSession.read.parquet(folder)


def passage_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Cut the passages ``wanted`` (row, at, words, key, content, doc, large) out of their rows' texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                words = text.encode().split()
                rows += [(s["key"], s["content"], s["doc"], s["large"], b" ".join(words[s["at"] : s["at"] + s["words"]])) for s in spans]
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["key", "content", "doc", "large", "passage"])

    spans = wanted.groupBy("row").agg(F.collect_list(F.struct("key", "content", "doc", "large", "at", "words")).alias("spans"))
    found = docs.select("row", "text").join(spans, "row").select("text", "spans").mapInArrow(
        cut, "key bigint, content bigint, doc bigint, large boolean, passage binary")
    folder = working_folder(docs.sparkSession, "passages")
    found.write.parquet(folder, compression="zstd")
    return docs.sparkSession.read.parquet(folder)


FOUND = "key bigint, content bigint, at int, until int, first bigint"


def found_in_shards(texts: DataFrame, window: int) -> DataFrame:
    """For each passage, the first document of its windows ``at`` to ``until``, from its key's suffix automaton."""

    def search(group: list[tuple[int, int, bytes]], key: int) -> pa.RecordBatch:
        group.sort()
        automaton, rows = SuffixAutomaton(), []
        split = [passage.split() for _, _, passage in group]
        for owner, words in enumerate(split):
            automaton.add(words, owner)
        for (_, content, _), words in zip(group, split, strict=True):
            owners = np.array(automaton.first_owners(words, window))
            opens = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
            ends = np.append(opens[1:], len(owners))
            rows += [(key, content, a, b, group[owners[a]][0]) for a, b in zip(opens.tolist(), ends.tolist(), strict=True)]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                                          ["key", "content", "at", "until", "first"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, last = [], None
        for batch in batches:
            for key, content, doc, passage in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if key != last and group:
                    yield search(group, last)
                    group = []
                group.append((doc, content, passage))
                last = key
        if group:
            yield search(group, last)

    return texts.select("key", "content", "doc", "passage").repartition("key").sortWithinPartitions("key").mapInArrow(find, FOUND)


def found_by_window(texts: DataFrame, window: int) -> DataFrame:
    """The same for keys with too many words for a shard, from the hashes of single windows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_chunks(batch["passage"].cast(pa.string())):
                words, first, _, _ = hash_words(data, bounds, EXACT_VALUES)
                counts = np.diff(first) - window + 1
                owner = np.repeat(np.arange(len(counts)), counts)
                at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                begins = first[owner] + at
                own = batch.slice(row, len(counts)).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays(
                    [own["key"], own["content"], own["doc"], pa.array(at, pa.int32()),
                     pa.array(span_hash(running_hash(words), begins, begins + window).view(np.int64))], ["key", "content", "doc", "at", "window"])

    windows = texts.mapInArrow(cut, "key bigint, content bigint, doc bigint, at int, window bigint")
    first = kept(windows.groupBy("window").agg(F.min("doc").alias("first")))  # the join can then split a hot window
    return windows.join(first, "window").select("key", "content", "at", (F.col("at") + 1).alias("until"), "first")


def without_repeats(docs: DataFrame, window: int = WINDOW, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Each row's doc_id, n_words, n_removed and clean_text, its kept words with one space between them."""
    docs = with_passages(docs, window)
    every = docs.select("row", "doc", F.inline("passages"))
    contents = every.groupBy("key", "content").agg(F.min(F.struct("doc", "row", "at", "windows")).alias("one"), F.max("doc").alias("last"))
    words = F.col("one.windows") + (window - 1)
    keys = contents.groupBy("key").agg(F.count("*").alias("contents"), F.sum(words.cast("long")).alias("key_words"),
                                       F.min("one.doc").alias("least"), F.max("last").alias("most"))
    shared = kept(contents.join(keys.where("least < most"), "key").select("key", "content", "one.*", words.alias("words"), "contents", "key_words"))

    alike = shared.where("contents = 1").select("key", "content", F.lit(0).alias("at"), F.col("windows").alias("until"), F.col("doc").alias("first"))
    texts = passage_texts(docs, shared.where("contents > 1").withColumn("large", F.col("key_words") > shard_words))
    found = alike.unionByName(found_in_shards(texts.where("not large"), window)).unionByName(found_by_window(texts.where("large"), window))

    # One row for each passage, so that a document's passages don't multiply with the windows found in them.
    found = found.groupBy("key", "content").agg(F.collect_list(F.struct("at", "until", "first")).alias("found"))
    earlier = F.filter("found", lambda part: part["first"] < F.col("doc"))
    gone = every.join(found.withColumnRenamed("key", "k").withColumnRenamed("content", "c"),
                      (F.col("key") == F.col("k")) & (F.col("content") == F.col("c")) & (F.size(earlier) > 0))
    spans = F.transform(earlier, lambda part: F.struct((F.col("at") + part["at"]).alias("begin"), (F.col("at") + part["until"] + (window - 1)).alias("end")))
    gone = gone.select("row", spans.alias("spans")).groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("gone"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 5000):
            for row, data, bounds in text_chunks(batch["text"]):
                words, first, starts, ends = hash_words(data, bounds, EXACT_VALUES)
                part = batch.slice(row, len(first) - 1)
                spans = part["gone"].flatten()
                shift = np.repeat(first[:-1], pc.fill_null(pc.list_value_length(part["gone"]), 0).to_numpy())
                marks = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(marks, shift + spans.field("begin").to_numpy(), 1)
                np.add.at(marks, shift + spans.field("end").to_numpy(), -1)
                keep = np.cumsum(marks[:-1]) == 0
                left = np.append(0, np.cumsum(keep))[first]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.diff(first)), pa.array(np.diff(first) - np.diff(left)),
                     joined(data, starts, ends, first, keep).cast(pa.string())], ["doc_id", "n_words", "n_removed", "clean_text"])

    return docs.select("row", "doc_id", "text").join(gone, "row", "left").select("doc_id", "text", "gone").mapInArrow(
        clean, "doc_id bigint, n_words bigint, n_removed bigint, clean_text string")


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document earlier ones already have, and the digest of its other words."""
    found = without_repeats(spark.read.parquet(f"{base}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("clean_text", 256).alias("kept_sha256"))
