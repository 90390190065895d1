"""Alignment of the tokens that two tokenizers give one text.

Side A is a byte-level tokenizer that reads a space and the text; side B is a piece model that puts the space there
itself. Both sides' tokens are laid over the same bytes. For every token start an as-of merge finds the token of
the other side that covers it, and both directions together give all overlaps. Overlapping tokens that end at the
same byte are linked, and each such end closes a group.

Neither side has a token that goes on over a single space. Texts are therefore cut there, and each distinct word is
aligned once in a task, with the space before it; texts take their groups and links from their words.

A null or empty text has no tokens, nor has one whose bytes a tokenizer changes (by normalising it, say). Rows are
aligned each on their own, so repeated rows and repeated or null ids are kept as they come. Strings of special
tokens in a text are plain text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.llm.prefix_tree import ranges
from boxoffice.llm.tokens import WordCodes, _byte_letters, small_batches, tokenizer_text
from boxoffice.llm.working import working_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SINGLE_SPACE = re.compile(r"(?<=[^ ]) (?=\S)")
WIDE_SPACE = re.compile(r"^ | \s| $")
B_IDS = 1 << 20  # a link's code is A's id times this, plus B's id
ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, groups string, links array<bigint>"


def piece_bytes(piece: str) -> bytes:
    """The text that a piece stands for; ``<0x41>`` is a single byte."""
    byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
    return bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()


def cut(text: str) -> list[str]:
    """A text's words, cut at single spaces; other white space stays with them."""
    if not text or not WIDE_SPACE.search(text):
        return text.split(" ") if text else []
    first, *others = SINGLE_SPACE.split(f" {text}")
    return [first[1:], *others]


class Aligner:
    """Encodes texts with both tokenizers and lays their tokens over one another. It holds about ``most_words`` words."""

    def __init__(self, tokenizer_json: str, piece_model: bytes, most_words: int = 400_000) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        self.a = Tokenizer.from_str(tokenizer_json)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        letters = {chr(letter): byte for byte, letter in _byte_letters().items()}
        known = sorted((number, token) for token, number in self.a.get_vocab().items())
        entries = [b""] * (known[-1][0] + 1)
        for number, token in known:
            entries[number] = bytes(letters[letter] for letter in token if letter in letters)
        self.a_bytes = pa.array(entries, pa.large_binary())
        self.b_bytes = pa.array(map(piece_bytes, map(self.b.id_to_piece, range(self.b.get_piece_size()))), pa.large_binary())
        most = max(len(self.a_bytes), len(self.b_bytes))
        self.labels = pa.array([f"{number}{mark}" for mark in ",|;" for number in range(most)], pa.large_string())
        self.most_words = most_words
        self.forget()

    def forget(self) -> None:
        self.words = WordCodes()
        self.counts = np.zeros((3, 0), dtype=np.int64)  # tokens of A and of B, and links
        self.groups = pa.array([], pa.large_string())
        self.links, self.opens = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    @staticmethod
    def tokens(ids: list[list[int]], entries: pa.Array, texts: list[bytes]) -> tuple[pd.DataFrame, np.ndarray]:
        """One row per token with its text and length in bytes, and whether each text's tokens spell it exactly.

        ``ids`` are those of each text, or those of runs of texts that the tokenizer never changes.
        """
        flat = np.fromiter(chain.from_iterable(ids), np.int64, sum(map(len, ids)))
        spelt = entries.take(pa.array(flat))
        ends = np.frombuffer(spelt.buffers()[1], np.int64)[: len(flat) + 1]
        if len(ids) == len(texts):
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
        else:
            counts = np.diff(np.searchsorted(ends, np.cumsum([0, *map(len, texts)])))
        data = memoryview(spelt.buffers()[2] or b"").cast("B")
        bounds = ends[np.append(0, np.cumsum(counts))].tolist()
        exact = [data[a:b] == text for a, b, text in zip(bounds, bounds[1:], texts, strict=False)]
        table = pd.DataFrame({"doc": np.repeat(np.arange(len(texts)), counts), "id": flat, "size": np.diff(ends)})
        return table, np.array(exact, dtype=bool)

    def learn(self, words: list[str]) -> None:
        """Align words that were not seen before."""
        spaced = [f" {word}" for word in words]
        want = [text.encode() for text in spaced]
        runs = ["".join(spaced[first : first + 500]) for first in range(0, len(spaced), 500)]
        a, a_exact = self.tokens([code.ids for code in self.a.encode_batch_fast(runs, add_special_tokens=False)], self.a_bytes, want)
        b, b_exact = self.tokens(self.b.encode(words, num_threads=1), self.b_bytes, want)
        exact = a_exact & b_exact
        for side in (a, b):
            side.drop(side.index[~exact[side["doc"]]], inplace=True)
            side["end"] = side["size"].cumsum()  # the same place on both sides, as both spell the same texts
            side["start"] = side["end"] - side["size"]

        # Overlaps: the covering token at each start. Of pairs that start together, the first merge has them all.
        other = pd.merge_asof(a, b, on="start", by="doc", suffixes=("_a", "_b"))
        more = pd.merge_asof(b, a.assign(begin=a["start"]), on="start", by="doc", suffixes=("_b", "_a"))
        overlaps = pd.concat([other, more[more["begin"] < more["start"]]])
        links = overlaps[overlaps["end_a"] == overlaps["end_b"]].sort_values("end_a")
        closing = links["end_a"].to_numpy()

        # Every token's label closes with the mark that follows it: in its side of the group, after A, after B.
        place, label = [], []
        for number, side in enumerate((a, b)):
            ends = side["end"].to_numpy()
            group = np.searchsorted(closing, ends)
            place.append(2 * group + number)
            label.append(side["id"].to_numpy() + len(self.labels) // 3 * np.where(closing[group] == ends, number + 1, 0))
        order = np.argsort(np.concatenate(place), kind="stable")
        spelt = self.labels.take(pa.array(np.concatenate(label)[order]))
        ends = np.frombuffer(spelt.buffers()[1], np.int64)
        counts = np.stack([np.bincount(table["doc"], minlength=len(words)) for table in (a, b, links)])
        bounds = ends[np.append(0, np.cumsum(counts[0] + counts[1]))]
        groups = pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(bounds), spelt.buffers()[2])
        self.groups = pa.concat_arrays([self.groups, groups])
        self.opens = np.append(self.opens, len(self.links) + np.cumsum(counts[2]) - counts[2])
        self.links = np.append(self.links, links["id_a"].to_numpy() * B_IDS + links["id_b"].to_numpy())
        self.counts = np.append(self.counts, counts, axis=1)

    def align(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
        """For each text the numbers of A's and B's tokens, its groups and its links."""
        if len(self.words) > self.most_words:
            self.forget()
        split = [cut(text) for text in texts]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        codes = np.fromiter((self.words[word] for words in split for word in words), np.int64, int(sizes.sum()))
        if self.words.new:
            new, self.words.new = self.words.new, []
            self.learn(new)
        owner = np.repeat(np.arange(len(texts)), sizes)
        changed = np.zeros(len(texts), dtype=bool)
        changed[owner[self.counts[0][codes] == 0]] = True
        codes, owner = codes[~changed[owner]], owner[~changed[owner]]

        bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
        n_a, n_b, n_links = np.diff(np.cumsum(np.pad(self.counts[:, codes], ((0, 0), (1, 0))), axis=1)[:, bounds], axis=1)
        spelt = self.groups.take(pa.array(codes))
        ends, data = np.frombuffer(spelt.buffers()[1], np.int64)[bounds].tolist(), memoryview(spelt.buffers()[2] or b"")
        groups = [str(data[a : max(a, b - 1)], "ascii") for a, b in zip(ends, ends[1:], strict=False)]
        links = self.links[ranges(self.opens[codes], self.counts[2][codes])]
        return n_a, n_b, pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_links)), pa.int32()), pa.array(links))


def aligned(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """Each row's alignment: doc_id, n_a, n_b, groups and links.

    ``groups`` lists the ids of both sides between common ends, as ``a1,a2|b1;a3|b2,b3``; ``links`` holds one code
    for each linked pair of tokens, ``a_id * B_IDS + b_id``.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokenizer_json, piece_model)
        for rows in small_batches(batches, size=1 << 19):
            found = aligner.align([text or "" for text in rows["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([rows["doc_id"], *map(pa.array, found[:2]), *found[2:]], ["doc_id", "n_a", "n_b", "groups", "links"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED)


def with_link_counts(alignments: DataFrame) -> DataFrame:
    """Replace ``links`` by n_links, count_sum and n_best, from how often each pair of ids is linked in all rows.

    ``n_best`` counts links whose pair is its B id's most frequent one, ties included. The table of pairs is small
    however large the corpus: as linked tokens end together, the shorter one is an ending of the longer, and
    vocabularies hold only a few endings of each entry.
    """
    pairs = alignments.select(F.explode("links").alias("link")).groupBy("link").count().toPandas().sort_values("link")
    best = pairs.groupby(pairs["link"] % B_IDS)["count"].transform("max") == pairs["count"]
    codes, counts, best = pairs["link"].to_numpy(np.int64), pairs["count"].to_numpy(np.int64), best.to_numpy(np.int64)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch["links"]
            found = np.searchsorted(codes, links.flatten().to_numpy(zero_copy_only=False))
            bounds = np.concatenate(([0], np.cumsum(np.diff(links.offsets.to_numpy()))))
            sums = [np.diff(np.concatenate(([0], np.cumsum(values[found])))[bounds]) for values in (counts, best)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, (np.diff(bounds), *sums))],
                                             [*batch.schema.names[:-1], "n_links", "count_sum", "n_best"])

    others = [column for column in alignments.columns if column != "links"]
    schema = ", ".join(f"{name} {alignments.schema[name].dataType.simpleString()}" for name in others)
    return alignments.select(*others, "links").mapInArrow(look_up, f"{schema}, n_links bigint, count_sum bigint, n_best bigint")


def document_alignment(spark: SparkSession, base: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Align all documents between two public vocabularies and report each one's counts and the digest of its groups."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, PIECE_MODEL), "rb") as file:
        model = file.read()
    found = aligned(spark.read.parquet(f"{base}/documents.parquet"), tokenizer_text(folder, BYTE_TOKENIZER), model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    written = working_folder(spark, "alignment")  # texts are encoded once; links are read again when all are counted
    found.select("doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_groups"), digest.alias("groups_sha256"), "links").write.parquet(written)
    return with_link_counts(spark.read.parquet(written))
