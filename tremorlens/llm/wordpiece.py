"""Token counts by greedy longest match, in time linear in the text.

The vocabulary becomes a trie with failure links. Following a link drops the
longest piece that can still be matched, and how many pieces that drops is
known beforehand, so a word's count is a sum over links and no piece is ever
built (Song et al., "Fast WordPiece Tokenization").
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tremorlens.llm.words import kept, word_blocks

WORD_START = "▁"
REMEMBERED = 500_000
BYTES = frozenset(f"<0x{i:02X}>" for i in range(256))  # pieces for characters without one
UNKNOWN = 1 << 40  # marks a word that no pieces make up, above any count


def read_vocabulary(path: str) -> tuple[str, ...]:
    """The text and byte pieces of a SentencePiece model; those that begin a word start with ``▁``."""
    model = SentencePieceProcessor(model_file=path)
    return tuple(model.id_to_piece(i) for i in range(model.vocab_size())
                 if not (model.is_control(i) or model.is_unknown(i)))


class PieceCounts(dict):
    """Word (UTF-8) to the number of its pieces; an unknown word is one piece and ``UNKNOWN``.

    Where no piece begins a word, ``▁`` alone does if the vocabulary has it. With
    all of ``BYTES`` in it, a character without a piece counts as its bytes, so no
    word is unknown.
    """

    def __init__(self, vocabulary: tuple[str, ...]):
        super().__init__()
        starts = {p[1:] for p in vocabulary if p.startswith(WORD_START) and len(p) > 1}
        self.bytes = BYTES.issubset(vocabulary)
        inner = {p for p in vocabulary if not p.startswith(WORD_START)} - (BYTES if self.bytes else set())
        # Node 0 stands before a word, node 1 between two of its pieces.
        self.children: list[dict[str, int]] = [{}, {}]
        ends = [False, False]
        for root, pieces in enumerate((starts, inner)):
            for piece in pieces:
                node = root
                for c in piece:
                    if c not in self.children[node]:
                        self.children[node][c] = len(ends)
                        self.children.append({})
                        ends.append(False)
                    node = self.children[node][c]
                ends[node] = True
        self.link, self.dropped = [-1] * len(ends), [0] * len(ends)
        if WORD_START in vocabulary or self.bytes:
            self.link[0], self.dropped[0] = 1, 1 if WORD_START in vocabulary else len(WORD_START.encode())
        queue = deque([0, 1])
        while queue:
            parent = queue.popleft()
            for c, node in self.children[parent].items():
                queue.append(node)
                if ends[node]:
                    self.link[node], self.dropped[node] = 1, 1
                    continue
                at, many = self.link[parent], self.dropped[parent]
                while at >= 0 and c not in self.children[at]:
                    many += self.dropped[at]
                    at = self.link[at]
                if at >= 0:
                    self.link[node], self.dropped[node] = self.children[at][c], many
                elif self.bytes:
                    self.link[node], self.dropped[node] = 1, many + len(c.encode())

    def count(self, word: str) -> int:
        node = pieces = 0
        for c in word:
            while c not in self.children[node]:
                if self.link[node] < 0:
                    break
                pieces += self.dropped[node]
                node = self.link[node]
            if c in self.children[node]:
                node = self.children[node][c]
            elif self.bytes and node == 1:
                pieces += len(c.encode())
            else:
                return UNKNOWN + 1
        while node != 1:
            if self.link[node] < 0:
                return UNKNOWN + 1
            pieces += self.dropped[node]
            node = self.link[node]
        return pieces

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = n = self.count(word.decode())
        return n


def piece_counts(vocabulary: tuple[str, ...]) -> PieceCounts:
    return kept(vocabulary, lambda: PieceCounts(vocabulary))


def count_tokens(docs: DataFrame, vocabulary: tuple[str, ...], key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Per row: key, ``n_words``, ``n_tokens`` and ``n_unknown`` (words that count as one token).

    Words are runs of characters other than ASCII white space. Null and empty
    texts have no tokens; an empty table gives no rows.
    """
    def of(texts: pa.Array) -> pa.Array:
        counts, out = piece_counts(vocabulary), np.zeros((3, len(texts)), np.int64)
        for i, t in enumerate(texts.cast(pa.binary())):
            for block in word_blocks(t.as_py() or b""):
                total = sum(map(counts.__getitem__, block))
                out[:, i] += len(block), total % UNKNOWN, total // UNKNOWN
        return pa.StructArray.from_arrays(list(out), ["n_words", "n_tokens", "n_unknown"])
    counted = F.arrow_udf(of, "n_words long, n_tokens long, n_unknown long")(F.col(text))
    return docs.select(F.col(key), counted.alias("counts")).select(key, "counts.*")
