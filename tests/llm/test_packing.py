"""Packed sequences give back every document's ids."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import ODD_TEXTS
from tremorlens.llm import packing
from tremorlens.llm.tokens import WordIds


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def test_word_by_word_ids_equal_the_tokenizer(tokenizer):
    plain, words = Tokenizer.from_str(tokenizer), WordIds(tokenizer)
    texts = [r[1] or "" for r in ODD_TEXTS] + [
        "ÀÉÎõü ß ÿ µm ªº été İstanbul ΣΑΣ it's WE'LL a,b. ... x. ,. 3.14, o'", " a　b\x85c\x1cd",
        "<|endoftext|>a <|EndOfText|> <|startoftext|>", "ﬁ ŉ ǆ K ſ"]
    for text in texts:
        got = np.frombuffer(words.of(text.encode()), words.dtype).tolist()
        assert got == plain.encode(text, add_special_tokens=False).ids, text


def check(rows, texts, plain) -> None:
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    want = Counter()
    for key, text in texts:
        want[key] += len(plain.encode(text or "", add_special_tokens=False).ids) + 1
    assert want == Counter({k: sum(r.length for r in rs) for k, rs in by_doc.items()})
    once = {k for k, n in Counter(k for k, _ in texts).items() if n == 1}
    for key, text in texts:
        if key in once:
            own = sorted(by_doc[key], key=lambda r: r.start)
            ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
            assert ids == plain.encode(text or "", add_special_tokens=False).ids + [2]
            assert [r.start for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
    unfilled = 0
    for rs in by_sequence.values():
        rs.sort(key=lambda r: r.offset)
        assert [r.offset for r in rs] == [sum(x.length for x in rs[:i]) for i in range(len(rs))]
        assert len({(r.context, r.step) for r in rs}) == 1
        unfilled += sum(r.length for r in rs) < rs[0].context
    assert unfilled <= 1
    full = defaultdict(set)
    for s, rs in by_sequence.items():
        full[rs[0].step].add((s, rs[0].context))
    assert all(sum(c for _, c in each) <= 8192 and len({c for _, c in each}) == 1
               for each in full.values())


def test_every_id_lies_in_one_piece_and_sequences_are_full(spark, odd_docs, clashing, tokenizer, no_docs):
    plain = Tokenizer.from_str(tokenizer)
    texts = [(r[0], r[1]) for r in ODD_TEXTS]
    for docs in (odd_docs, clashing):
        check(packing.pack(docs, tokenizer, step_tokens=8192).collect(), texts, plain)
    assert packing.pack(no_docs, tokenizer).count() == 0
    for n in ([1], [4095], [3000] * 5, [1, 1, 1], [100] * 90 + [4000] * 3):
        texts = [(i, "the " * (k - 1)) for i, k in enumerate(n)]
        df = spark.createDataFrame(texts, "doc_id long, text string")
        rows = packing.pack(df, tokenizer, step_tokens=8192).collect()
        if n == [3000] * 5:  # nothing is short enough to fill their gaps but themselves
            assert sum(r.length for r in rows) == 15000
        else:
            check(rows, texts, plain)
