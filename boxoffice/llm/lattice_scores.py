"""Text likelihood by a subword lattice.

A text is a stream of pieces of an existing subword vocabulary. A word's probability is the sum over all ways
to cut it into pieces, found by a forward recursion in log space; the text's is the product over its words and
one end piece. The vocabulary's scores weigh the cuts at first. The training texts then re-weigh the pieces:
each counts as often as it is expected in their words.

Beside it stands a plain word model with add-half smoothing as a base to compare with. Words are runs of
characters other than ASCII white space, with A-Z lowered. A null text is empty: it has only its end. Rows
without an id count as training rows, and repeated rows are scored each.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.llm.tokens import WordCodes, small_batches
from boxoffice.llm.wordhash import mix, running_hash, span_hash
from boxoffice.llm.working import kept, working_folder

VOCABULARY_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
END_PIECE = "</s>"
PIECE_LENGTH = 16
# The most frequent words' counts are sent to every task, at about 100 bytes each; the others are joined.
SHARED_WORDS = 100_000
WORDS_HELD = 500_000
WORDS_AT_ONCE = 10_000


def vocabulary_weights(model: bytes) -> dict[str, float]:
    """Log weights of a vocabulary's pieces from its scores.

    A vocabulary of merges scores a piece by its rank, which stands for a frequency falling as one over the rank.
    """
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    usual = [i for i in range(len(pieces)) if not (pieces.is_unknown(i) or pieces.is_control(i))]
    order = sorted(usual, key=pieces.get_score, reverse=True)
    weights = {pieces.id_to_piece(i): 1 / (rank + 10) for rank, i in enumerate(order)}
    weights[END_PIECE] = max(weights.values())
    total = sum(weights.values())
    return {piece: math.log(weight / total) for piece, weight in weights.items()}


class Lattice:
    """All ways to cut words into pieces, for many words at once.

    ``pieces`` gives log probabilities. A character that is no piece is cut into its UTF-8 byte pieces.
    """

    def __init__(self, pieces: dict[str, float]) -> None:
        self.names = [*pieces]
        self.weights = np.array([*pieces.values()])
        self.byte_pieces = {byte: self.names.index(f"<0x{byte:02X}>") for byte in range(256)}
        hashes = np.array([span_hash(running_hash(self._values(name)), np.zeros(1, int), np.array([len(name)]))[0]
                           for name in self.names])
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.maybe = np.zeros(1 << 20, dtype=bool)  # most spans are no pieces, which one look here tells
        self.maybe[hashes >> np.uint64(44)] = True

    @staticmethod
    def _values(text: str) -> np.ndarray:
        return mix(np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64) + np.uint64(1))

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of the piece with each hash, or -1."""
        found = np.full(len(hashes), -1)
        maybe = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        found[maybe] = np.where(self.hashes[at] == hashes[maybe], self.order[at], -1)
        return found

    def _cut(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, dict[int, int]]:
        """Lay out words, longest first: their order, their starts, and each place's pieces and weights by length."""
        marked = [SPACE_MARK + word for word in words]
        lengths = np.array([len(word) for word in marked])
        order = np.argsort(-lengths, kind="stable")
        text = "".join([marked[k] for k in order])
        starts = np.concatenate(([0], np.cumsum(lengths[order])))
        left = np.repeat(starts[1:], lengths[order]) - np.arange(len(text))
        sums = running_hash(self._values(text))
        pieces = np.full((PIECE_LENGTH, len(text)), -1)
        for size in range(1, PIECE_LENGTH + 1):
            places = np.flatnonzero(left >= size)
            pieces[size - 1, places] = self._find(span_hash(sums, places, places + size))
        weights = np.where(pieces >= 0, self.weights[pieces], -np.inf)
        strange = {int(at): text[at] for at in np.flatnonzero(pieces[0] < 0)}
        for at, letter in strange.items():
            weights[0, at] = sum(self.weights[self.byte_pieces[byte]] for byte in letter.encode())
        return order, starts, pieces, weights, strange

    @staticmethod
    def _forward(starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Log probability of reaching each place of each word; a word's places are its characters and its end."""
        lengths = np.diff(starts)
        first = starts[:-1] + np.arange(len(lengths))  # one more place than characters in every word
        reached = np.zeros(starts[-1] + len(lengths))
        for end in range(1, lengths.max(initial=0) + 1):
            live = np.searchsorted(-lengths, -end, side="right")
            sizes = np.arange(1, min(PIECE_LENGTH, end) + 1)[:, None]
            paths = reached[first[:live] + end - sizes] + weights[sizes - 1, starts[:live] + end - sizes]
            top = paths.max(axis=0)
            reached[first[:live] + end] = top + np.log(np.exp(paths - top).sum(axis=0))
        return reached

    def log10(self, words: list[str]) -> np.ndarray:
        """Log10 of each word's probability over all cuts."""
        out = np.zeros(len(words))
        for k in range(0, len(words), WORDS_AT_ONCE):
            order, starts, _, weights, _ = self._cut(words[k : k + WORDS_AT_ONCE])
            reached = self._forward(starts, weights)
            out[k + order] = reached[starts[1:] + np.arange(len(order))] / np.log(10)
        return out

    def expected(self, words: list[str], times: np.ndarray) -> np.ndarray:
        """How often each piece is expected when every word occurs so many times."""
        counts = np.zeros(len(self.names))
        for k in range(0, len(words), WORDS_AT_ONCE):
            order, starts, pieces, weights, strange = self._cut(words[k : k + WORDS_AT_ONCE])
            reached = self._forward(starts, weights)
            lengths = np.diff(starts)
            first = starts[:-1] + np.arange(len(lengths))
            share = np.zeros(len(reached))
            share[first + lengths] = times[k : k + WORDS_AT_ONCE][order]
            for end in range(lengths.max(initial=0), 0, -1):
                live = np.searchsorted(-lengths, -end, side="right")
                for size in range(1, min(PIECE_LENGTH, end) + 1):
                    at, place = starts[:live] + end - size, first[:live] + end
                    part = share[place] * np.exp(reached[place - size] + weights[size - 1, at] - reached[place])
                    share[place - size] += part
                    weights[size - 1, at] = part  # a weight is not needed after its end, so its place takes the count
            found = pieces >= 0
            counts += np.bincount(pieces[found], weights[found], len(counts))
            for at, letter in strange.items():
                for byte in letter.encode():
                    counts[self.byte_pieces[byte]] += weights[0, at]
        return counts


def text_words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def count_words(docs: DataFrame) -> DataFrame:
    """How often every word occurs in ``docs``: word and n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([*words], pa.binary()).cast(pa.string()),
                                               pa.array([*words.values()], pa.int64())], ["word", "n"])

        words: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"].cast(pa.binary()):
                words.update(text_words(text.as_py()))
                if len(words) > WORDS_HELD:
                    yield rows()
                    words.clear()
        yield rows()

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def fit_pieces(words: DataFrame, texts: int, weights: dict[str, float], smoothing: float = 0.1) -> dict[str, float]:
    """Log probabilities of the pieces: their expected counts in the words, and one end for each text."""

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice(weights)
        counts = sum((lattice.expected([*batch["word"]], batch["n"].to_numpy(float)) for batch in batches), np.zeros(len(weights)))
        yield pd.DataFrame({"piece": lattice.names, "n": counts})[counts > 0]

    sums = words.mapInPandas(expect, "piece string, n double").groupBy("piece").agg(F.sum("n").alias("n"))
    found = {row["piece"]: row["n"] for row in sums.collect()}  # at most one row for each piece of the vocabulary
    counts = {piece: found.get(piece, 0.0) + smoothing for piece in weights}
    counts[END_PIECE] += texts
    total = sum(counts.values())
    return {piece: math.log(n / total) for piece, n in counts.items()}


def frequent_words(words: DataFrame, most: int = SHARED_WORDS) -> dict[bytes, int]:
    """Counts of the most frequent words, as many whole levels of frequency as fit in ``most`` words."""
    level = F.floor(F.log2("n") * 16)
    sizes = words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()  # under 1,100 levels
    least, held = None, 0
    for row in sizes:
        held += row["count"]
        if held > most:
            break
        least = row["level"]
    if least is None:
        return {}
    return {row["word"].encode(): row["n"] for row in words.where(level >= least).collect()}


def score_texts(docs: DataFrame, training: Column, vocabulary: bytes) -> DataFrame:
    """Learn from the rows of ``docs`` (doc_id, text) where ``training`` holds, and score all of them.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (tokens found in training), train_tokens,
    base_score and score, both log10 probabilities.
    """
    training = F.coalesce(training, F.lit(True))
    learnt = docs.where(training)
    texts = learnt.count()
    # The words are few bytes but much work, so they are spread over all tasks.
    words = kept(count_words(learnt).repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    distinct, total = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    total, distinct = total + texts, distinct + (texts > 0)
    spread = math.log10(total + 0.5 * (distinct + 1))
    pieces = fit_pieces(words, texts, vocabulary_weights(vocabulary))
    shared = frequent_words(words)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, end = Lattice(pieces), pieces[END_PIECE] / math.log(10)
        codes, seen, likely, times = WordCodes(), [], np.zeros(0), np.zeros(0)
        for rows in small_batches(batches):
            split = [text_words(text.as_py()) for text in rows["text"].cast(pa.binary())]
            bounds = np.concatenate(([0], np.cumsum([len(words) for words in split], dtype=np.int64)))
            tokens = np.fromiter((codes[word] for words in split for word in words), np.int64, int(bounds[-1]))
            new, codes.new = codes.new, []
            seen += new
            likely = np.concatenate((likely, lattice.log10([word.decode() for word in new])))
            times = np.concatenate((times, [shared.get(word, -1) for word in new]))

            def add_up(values: np.ndarray, bounds: np.ndarray = bounds) -> np.ndarray:
                return np.diff(np.concatenate(([0], np.cumsum(values)))[bounds])

            common = times[tokens] >= 0
            usual = np.where(common, np.log10(np.maximum(times, 0) + 0.5)[tokens] - spread, 0)
            owner = np.repeat(np.arange(len(split)), np.diff(bounds))[~common]
            pairs, repeats = np.unique(owner * len(seen) + tokens[~common], return_counts=True)
            rare = pa.StructArray.from_arrays(
                [pa.array([seen[k] for k in pairs % len(seen)] if len(pairs) else [], pa.binary()).cast(pa.string()),
                 pa.array(repeats, pa.int64())], ["word", "times"])
            cuts = np.searchsorted(pairs, np.arange(len(split) + 1) * len(seen))
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], rows["held_out"], pa.array(np.diff(bounds) + 1), pa.array(add_up(common) + int(texts > 0)),
                 pa.array(add_up(usual) + math.log10(texts + 0.5) - spread), pa.array(add_up(likely[tokens]) + end),
                 pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), rare)],
                ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"])
            if len(seen) > WORDS_HELD:
                codes, seen, likely, times = WordCodes(), [], np.zeros(0), np.zeros(0)

    # The scores are written once, as the rare words' counts come by a join of their own.
    folder = working_folder(docs.sparkSession, "scores")
    schema = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double, "
              "rare array<struct<word:string,times:bigint>>")
    scored = docs.select(F.col("doc_id").cast("long"), (~training).alias("held_out"), "text").mapInArrow(score, schema)
    scored.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    scored = docs.sparkSession.read.parquet(folder)
    rare = scored.select("row", F.inline("rare")).join(words, "word", "left")
    n, times = F.coalesce("n", F.lit(0)), F.col("times")
    rare = rare.groupBy("row").agg(F.sum(times * (F.log10(n + 0.5) - spread)).alias("rare_score"),
                                   F.sum(F.when(n > 0, times).otherwise(0)).alias("rare_known"))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"), "score")


def document_likelihood(spark: SparkSession, base: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Score all documents by a model learnt from four fifths of them, told by a checksum of their ids."""
    with open(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        vocabulary = file.read()
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 5 != 1, vocabulary)
