"""Token ids of texts, with words encoded once and remembered."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tremorlens.llm.words import kept, word_blocks

# Words remembered per Python worker, about 50 MB.
REMEMBERED = 250_000
_LATIN_LETTERS = [c for c in map(chr, range(256)) if c.isalpha()]


class WordIds(dict):
    """Word (UTF-8) to its token ids, as bytes of ``dtype``.

    For tokenizers that lower-case, drop white space and split letters from
    punctuation, as CLIP's does: there a text's ids are those of its words.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        small = self.tokenizer.get_vocab_size() <= 1 << 16
        self.dtype = np.dtype("<u2" if small else "<u4")
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.as_bytes = {ord(c): byte_level.pre_tokenize_str(c)[0][0] for c in _LATIN_LETTERS}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if text[-1] in ",." and text[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            if text.isalpha() and ord(max(text)) < 256:
                # Composed letters alone: only the merges are left to do.
                found = [t.id for t in self.tokenizer.model.tokenize(
                    text.lower().translate(self.as_bytes))]
            else:
                found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = np.array(found, self.dtype).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids
        return ids

    def of(self, text: bytes) -> bytes:
        # Special tokens count only in their own spelling.
        lowered = text if b"<|" in text else text.lower()
        return b"".join(b"".join(map(self.__getitem__, block)) for block in word_blocks(lowered))


def word_ids(tokenizer: str) -> WordIds:
    return kept(tokenizer, lambda: WordIds(tokenizer))


def token_ids(text: Column, tokenizer: str, end_id: int) -> Column:
    """Ids of a text and ``end_id``, as little-endian bytes (see :func:`id_width`).

    ``tokenizer`` is the JSON text of a tokenizer file. Null counts as empty.
    """
    def of(texts: pa.Array) -> pa.Array:
        ids = word_ids(tokenizer)
        end = np.array([end_id], ids.dtype).tobytes()
        return pa.array([ids.of(t.as_py() or b"") + end for t in texts.cast(pa.binary())],
                        pa.binary())
    return F.arrow_udf(of, "binary")(text)


def id_width(tokenizer: str) -> int:
    """Bytes per id that :func:`token_ids` writes."""
    return word_ids(tokenizer).dtype.itemsize
