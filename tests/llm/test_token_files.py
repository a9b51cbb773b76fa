"""Token files give back every document's ids."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.conftest import ODD_TEXTS
from tremorlens.llm import token_coder, token_files
from tremorlens.session import run_folder


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 400), st.sampled_from([1, 2, 9, 50_000, 2**32 - 1]),
                          st.integers(0, 9)), min_size=1, max_size=6))
def test_blocks_round_trip(shapes):
    blocks = [np.random.default_rng(seed).integers(0, most, n).astype("<u4") for n, most, seed in shapes]
    back = token_coder.decode_blocks(token_coder.encode_blocks(blocks))
    assert all(np.array_equal(a, b) for a, b in zip(blocks, back, strict=True))


def test_repetition_is_predicted_and_damage_is_noticed():
    phrase = np.tile(np.arange(50, dtype="<u4") * 977, 100)
    [coded] = token_coder.encode_blocks([phrase])
    assert len(coded) < len(phrase) / 8  # under one bit an id
    broken = bytearray(coded)
    broken[-40] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_coder.decode_blocks([bytes(broken)])


def test_documents_round_trip(spark, odd_docs, clashing, no_docs, monkeypatch):
    # Short blocks, so that documents are cut by blocks and by groups.
    monkeypatch.setattr(token_files, "BLOCK", 100)
    monkeypatch.setattr(token_files, "GROUP", 1000)
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    plain = Tokenizer.from_str(tokenizer)
    for docs in (odd_docs, clashing):
        folder = run_folder(spark, "tokens")
        token_files.write_tokens(docs, folder, tokenizer)
        rows = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r.start)
        assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
        keys = [r.doc_id for r in rows]
        assert keys == sorted(keys, key=lambda k: (k is not None, k))
        want = sorted((str(k), *plain.encode(text or "", add_special_tokens=False).ids, 1)
                      for k, text, *_ in ODD_TEXTS)
        assert sorted((str(r.doc_id), *np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == want
    folder = run_folder(spark, "tokens")
    token_files.write_tokens(no_docs, folder, tokenizer)
    assert token_files.read_tokens(spark, folder).count() == 0


def test_ids_are_sent_between_tasks_once(odd_docs, capsys):
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    token_files.coded_blocks(odd_docs, tokenizer).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == 1 and "Join" not in plan
