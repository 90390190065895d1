"""Texts put together again from the words that an operation keeps."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from boxoffice.llm.prefix_tree import ranges


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, keep: np.ndarray) -> pa.Array:
    """Each text's kept words with one space between them.

    ``data`` holds the UTF-8 bytes of a run of texts, ``starts`` and ``ends`` the words' places in it, and ``first``
    the number of each text's first word (and of all words, at its end), as ``hash_words`` gives them.
    """
    lengths = (ends - starts)[keep] + 1  # with the space after the word
    places = ranges(starts[keep], lengths)
    closing = np.cumsum(lengths)
    text = data[np.minimum(places, max(0, len(data) - 1))]
    text[closing - 1] = ord(" ")
    words = np.concatenate(([0], np.cumsum(keep)))[first]
    bounds = np.concatenate(([0], closing))[words]
    filled = np.diff(words) > 0
    stays = np.ones(len(text), dtype=bool)
    stays[bounds[1:][filled] - 1] = False  # no space after a text's last word
    offsets = bounds - np.concatenate(([0], np.cumsum(filled)))
    return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text[stays]))
