"""Token alignment compared with a plain byte-by-byte walk over made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from boxoffice.llm.token_alignment import document_alignment

TEXTS = [
    "The quick brown fox jumps over 1234567 lazy dogs.", "Añadió ñandúes — 漢字 und Straßenbahn 🎭!", "", None, " ",
    "  two  spaces\n\nand\ttabs \r\n", "<|endoftext|> and <s> or </s> are plain text here", "▁ is not a space",
    "The quick brown fox", "The quick brown fox", "x" * 3000, "café café ﬁne ①", "a", "\x00 control \x01",
]


def plain_alignment(texts):
    """The expected rows, from lists of token ends."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    side_a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    side_a.encode_special_tokens = True
    side_b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letter = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in printable)}

    def piece(number):
        text = side_b.id_to_piece(number)
        return bytes([int(text[3:5], 16)]) if side_b.is_byte(number) else text.replace("▁", " ").encode()

    found = []
    for text in texts:
        a = [(n, bytes(letter[c] for c in side_a.id_to_token(n))) for n in side_a.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(n, piece(n)) for n in side_b.encode(text)] if text else []
        want = f" {text}".encode()
        if not text or b"".join(x for _, x in a) != want or b"".join(x for _, x in b) != want:
            found.append(([], [], []))
            continue
        groups, links, own_a, own_b, end_a, end_b = [], [], [], [], 0, 0
        while a or b:
            if end_a <= end_b and a:
                own_a.append(a[0][0])
                end_a += len(a.pop(0)[1])
            else:
                own_b.append(b[0][0])
                end_b += len(b.pop(0)[1])
            if end_a == end_b and own_a and own_b:
                groups.append(",".join(map(str, own_a)) + "|" + ",".join(map(str, own_b)))
                links.append((own_a[-1], own_b[-1]))
                own_a, own_b = [], []
        found.append((groups, links, None))
    counts = Counter(link for _, links, _ in found for link in links)
    best = {}
    for (_, b), count in counts.items():
        best[b] = max(best.get(b, 0), count)
    rows = []
    for groups, links, _ in found:
        text = ";".join(groups)
        rows.append((sum(g.count(",", 0, g.index("|")) + 1 for g in groups), sum(g.count(",", g.index("|")) + 1 for g in groups), len(groups), len(links),
                     sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return rows


@pytest.fixture(scope="module")
def aligned_rows(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("alignment"))
    rows = [(k, text, 5) for k, text in enumerate(TEXTS)] + [(None, "no id", 5), (0, TEXTS[0], 5)]
    spark.createDataFrame(rows, "doc_id long, text string, n_links long").repartition(3).write.parquet(f"{base}/documents.parquet")
    return rows, document_alignment(spark, base).collect()


def test_alignment_equals_a_plain_walk(aligned_rows):
    rows, found = aligned_rows
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    expected = [(row[0], *values) for row, values in zip(rows, plain_alignment([row[1] for row in rows]), strict=True)]
    assert sorted(((row["doc_id"], *(row[c] for c in columns)) for row in found), key=str) == sorted(expected, key=str)
    assert sum(values[1] > 0 for values in expected) >= 10  # most of the texts do have tokens


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert document_alignment(spark, str(tmp_path)).collect() == []
