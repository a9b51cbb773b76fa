"""Targets, epochs and reruns of the source mix."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tests.llm.conftest import ODD_TEXTS
from tremorlens.llm import mixing


def plain_targets(sizes: dict) -> dict:
    """Divide the budget by weight, cap, and divide the excess again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, capped = 1.5 * sum(sizes.values()), {}
    while True:
        open_ = [s for s in order if s not in capped]
        total = sum(weight[s] for s in open_)
        share = {s: left * weight[s] / total for s in open_}
        above = {s: 2.0 * sizes[s] for s in open_ if share[s] > 2 * sizes[s]}
        if not above:
            return capped | share
        capped |= above
        left -= sum(above.values())


def test_targets_and_taken_words(odd_docs, clashing):
    sizes = defaultdict(int)
    for row in ODD_TEXTS:
        sizes[row[3]] += len((row[1] or "").encode().split())
    want = plain_targets(sizes)
    for docs in (odd_docs, clashing):
        rows = mixing.mix(docs).join(docs.select("doc_id", "source").distinct(), "doc_id").collect()
        taken = defaultdict(int)
        for r in rows:
            assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
            assert 0 <= r.taken <= 2 * r["size"]
            if r.taken > r["size"]:
                assert r.target > r.source_size  # no second pass before the first is complete
            taken[r.source] += r.taken
        assert len(rows) == len(ODD_TEXTS) - 1  # the null key finds no partner in the join
        for source in ("a", "b", "s0", "s1", "s2", "s3", "\U0001f600"):
            assert taken[source] == round(want[source])


def test_reruns_agree_and_quality_comes_first(spark, odd_docs):
    first = sorted(map(repr, mixing.mix(odd_docs).collect()))
    assert sorted(map(repr, mixing.mix(odd_docs.repartition(5)).collect())) == first
    docs = spark.range(4000).selectExpr("id AS doc_id", "'some five words of text' AS text",
                                        "if(id % 10 = 0, 'a', 'b') AS source")
    quality = spark.range(4000).selectExpr("id AS doc_id", "cast(id % 2 AS int) AS quality")
    got = mixing.mix(docs, quality, share=0.5).where("source = 'b'").selectExpr(
        "avg(if(doc_id % 2 = 1, taken, null)) AS good", "avg(if(doc_id % 2 = 0, taken, null)) AS bad")
    good, bad = got.first()
    assert good > 1.4 * bad > 0


def test_sampled_documents_are_whole_and_repeated(odd_docs, clashing, no_docs):
    for docs in (odd_docs, clashing):
        sampled = mixing.sample_mix(docs)
        assert sampled.columns == docs.columns
        assert set(map(repr, sampled.collect())) <= set(map(repr, docs.collect()))
        wanted = {(r.doc_id): -(-r.taken // r["size"]) for r in mixing.mix(docs).where(
            "taken > 0 AND doc_id NOT IN (9, 10)").collect()}
        counts = {r.doc_id: r["count"] for r in sampled.groupBy("doc_id").count().collect()}
        assert {k: v for k, v in counts.items() if k not in (9, 10, None)} == wanted
    assert mixing.mix(no_docs).count() == mixing.sample_mix(no_docs).count() == 0
