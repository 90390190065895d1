"""Token ids of whole texts by a public tokenizer."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500, size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut batches with a ``text`` column into short ones, shorter where texts are long, to bound memory."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy())
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = min(first + rows, max(first + 1, int(np.searchsorted(ends, before + size))))
            yield batch.slice(first, last - first)
            first = last


def tokenizer_text(folder: str, name: str = TOKENIZER_FILE) -> str:
    """A tokenizer's definition, to be sent to the tasks: executors need not have the file."""
    with open(os.path.join(folder, name), encoding="utf-8") as file:
        return file.read()


class WordCodes(dict):
    """Numbers words in order of appearance and notes the new ones."""

    def __init__(self) -> None:
        self.new: list[bytes | str] = []

    def __missing__(self, word: bytes | str) -> int:
        self[word] = code = len(self)
        self.new.append(word)
        return code


# Latin letters, perhaps before ASCII punctuation: the greater part of most texts.
PLAIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<mark>[!-/:-@\[-`{-~]*)$"
PLAIN_LETTERS = re.compile("[a-zß-öø-ÿ]+")


def strung(ids: np.ndarray, starts: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists of ids at ``picks`` in a row, and where each begins (and the last ends).

    List k is ``ids[starts[k]:starts[k + 1]]``.
    """
    first = starts[picks]
    lengths = starts[picks + 1] - first
    ends = np.concatenate(([0], np.cumsum(lengths)))
    return ids[np.repeat(first - ends[:-1], lengths) + np.arange(ends[-1])], ends


def _byte_letters() -> dict[int, int]:
    """The printable character that stands for each byte in the vocabulary of a byte-level tokenizer."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {**{byte: byte for byte in printable}, **{byte: 256 + n for n, byte in enumerate(others)}}


class WordEncoder:
    """Encodes texts with a lower-casing byte-level tokenizer that drops white space and never merges across it.

    Such a tokenizer gives a text the ids of its words one after another, and a plain word those of its letters and of
    the punctuation after them. So each distinct piece is encoded once and texts are put together from the known
    pieces. Plain letters go straight to the tokenizer's merges; its other steps would leave them as they are. At most
    about ``most_pieces`` pieces are held.
    """

    def __init__(self, tokenizer_json: str, most_pieces: int = 400_000) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merge = self.tokenizer.model.tokenize
        self.byte_letters = _byte_letters()
        self.most_pieces = most_pieces
        self._forget()

    def _forget(self) -> None:
        self.codes = WordCodes()
        self.ids = np.zeros(0, dtype=np.uint32)
        self.starts = np.zeros(1, dtype=np.int64)

    def _piece(self, piece: str) -> list[int]:
        if not PLAIN_LETTERS.fullmatch(piece):
            return self.tokenizer.encode(piece, add_special_tokens=False).ids
        letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.byte_letters)
        return [token.id for token in self.merge(letters)]

    def _learn(self) -> None:
        new, self.codes.new = self.codes.new, []
        found = [self._piece(piece) for piece in new]
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), np.uint32)))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(lengths)))

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words in a row, and where each word begins (and the last ends)."""
        plain = pc.extract_regex(words, PLAIN_WORD)  # null for other words, which are one piece
        letters, marks = (pc.struct_field(plain, name) for name in ("letters", "mark"))
        pieces = pa.concat_arrays([pc.coalesce(pc.utf8_lower(letters), words), pc.fill_null(marks, "")]).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False)
        codes = np.fromiter(map(self.codes.__getitem__, distinct), np.int64, len(distinct))
        if self.codes.new:
            self._learn()
        ids, bounds = strung(self.ids, self.starts, codes[pieces.indices.to_numpy().reshape(2, -1).T.ravel()])
        return ids, bounds[::2]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each closed by the end id, and where each text begins (and the last ends)."""
        if len(self.codes) > self.most_pieces:
            self._forget()
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        words = split.flatten().dictionary_encode()
        ids, ends = strung(*self._words(words.dictionary), words.indices.to_numpy())
        bounds = ends[split.offsets.to_numpy()]
        return np.insert(ids, bounds[1:], END_ID), bounds + np.arange(len(texts) + 1)


def encoded(texts: pa.Array, encoder: WordEncoder, rows: int = 1000,
            size: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Encode a text column in small runs of rows, to bound memory; a null text is empty."""
    run: list[bytes] = []
    held = 0
    for text in texts.cast(pa.large_binary()):
        run.append(text.as_py() or b"")
        held += len(run[-1])
        if len(run) == rows or held > size:
            yield encoder.encode(run)
            run, held = [], 0
    if run:
        yield encoder.encode(run)
