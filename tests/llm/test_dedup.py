"""Near and exact duplicates against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import xxhash

from tests.llm.conftest import ODD_TEXTS
from tremorlens.llm import components, exact, simhash
from tremorlens.llm.components import connected_components
from tremorlens.llm.scratch import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[tuple]) -> dict[int, int]:
    """Fingerprint to smallest key, by comparing all pairs."""
    root = {fp: fp for _, fp in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    distinct = sorted(root)
    for i, a in enumerate(distinct):
        for b in distinct[:i]:
            if (a ^ b).bit_count() <= 3:
                root[find(a)] = find(b)
    least = defaultdict(list)
    for key, fp in prints:
        if key is not None:
            least[find(fp)].append(key)
    return {fp: min(least[find(fp)], default=None) for fp in distinct}


def test_fingerprints_and_components_equal_brute_force(odd_docs, clashing):
    prints = [(row[0], plain_fingerprint(row[1])) for row in ODD_TEXTS]
    of = plain_components(prints)
    want = sorted(((k, fp, of[fp]) for k, fp in prints), key=repr)
    for docs in (odd_docs, clashing):
        got = [(r.doc_id, r.fp % 2 ** 64, r.component_id)
               for r in simhash.near_duplicates(docs).collect()]
        assert sorted(got, key=repr) == want


def test_every_pair_within_three_bits_is_linked(spark):
    rng = random.Random(1)
    prints = {0, 2 ** 64 - 1}
    for _ in range(150):
        at = rng.getrandbits(64)
        prints.add(at)
        for _ in range(3):
            near = at
            for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4])):
                near ^= 1 << bit
            prints.add(near)
    signed = {p: p - 2 ** 64 if p >= 2 ** 63 else p for p in prints}
    df = spark.createDataFrame([(s,) for s in signed.values()], "fp long")
    for bits in (0, 1, 3, 5):
        got = {(r.a, r.b) for r in simhash.linked_fingerprints(df, bits).collect()}
        want = {tuple(sorted((signed[a], signed[b]))) for a in prints for b in prints
                if a < b and (a ^ b).bit_count() <= bits}
        assert got == want


def test_long_chains_and_hot_nodes_form_one_component(spark):
    chain = [(i, i + 1) for i in range(1, 120)]
    star = [(1000, 1000 + i) for i in range(1, 300)]
    got = {r.node: r.root for r in connected_components(
        spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 121)} | {1000 + i: 1000 for i in range(1, 300)}


def test_one_row_of_each_near_duplicate_group_stays(odd_docs, clashing, no_docs):
    of = plain_components([(r[0], plain_fingerprint(r[1])) for r in ODD_TEXTS])
    groups = set(of.values())
    for docs in (odd_docs, clashing):
        kept = simhash.drop_near_duplicates(docs)
        assert kept.columns == docs.columns
        assert sorted((r.doc_id for r in kept.collect()), key=repr) == sorted(groups, key=repr)
    assert simhash.near_duplicates(no_docs).count() == simhash.drop_near_duplicates(no_docs).count() == 0


def squeezed(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_exact_groups_equal_brute_force(odd_docs, clashing):
    groups = defaultdict(list)
    for row in ODD_TEXTS:
        groups[squeezed(row[1])].append(row)
    best = {t: min(rows, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0))
            for t, rows in groups.items()}
    want = sorted(((r[0], best[squeezed(r[1])][0], len(groups[squeezed(r[1])]),
                    hashlib.sha256(squeezed(r[1]).encode()).hexdigest()) for r in ODD_TEXTS), key=repr)
    for docs in (odd_docs, clashing):
        got = exact.exact_groups(docs, digests=True).collect()
        assert sorted(((r.doc_id, r.keep_id, r.group_size, r.digest) for r in got), key=repr) == want
        assert sum(r.kept for r in got) == len(groups)
        assert {(r.doc_id, r.digest) for r in got if r.kept} == {(r.keep_id, r.digest) for r in got}
        lazily = exact.exact_groups(docs)
        assert sorted(map(repr, lazily.drop("digest").collect())) == sorted(
            map(repr, exact.exact_groups(docs, digests=True).drop("digest").collect()))


def test_dropping_exact_duplicates_keeps_whole_rows(odd_docs, clashing, no_docs):
    for docs in (odd_docs, clashing):
        kept = exact.drop_exact_duplicates(docs)
        assert kept.columns == docs.columns
        texts = [squeezed(r.text) for r in kept.collect()]
        assert sorted(texts) == sorted({squeezed(r[1]) for r in ODD_TEXTS})
        assert set(map(repr, kept.collect())) <= set(map(repr, docs.collect()))
    assert exact.exact_groups(no_docs).count() == exact.drop_exact_duplicates(no_docs).count() == 0


def test_only_possible_duplicates_are_hashed_in_full(odd_docs):
    hashed = exact.with_digest(odd_docs, "text", "sha").where("sha IS NOT NULL")
    assert {r.doc_id for r in hashed.collect()} == {1, 3, 4, 5, 6, 9, 100}


def test_component_steps_broadcast_nothing(spark, capsys):
    links = spark.createDataFrame([(2, 1), (3, 2), (5, 4)], "u long, v long")
    for step in (components._large_star, components._small_star):
        step(links).explain()
        assert "Broadcast" not in capsys.readouterr().out


def test_near_duplicates_broadcast_no_table(odd_docs, capsys, monkeypatch):
    def shown(df, name):
        df.explain()
        return stored(df, name)
    monkeypatch.setattr(simhash, "stored", shown)
    simhash.near_duplicates(odd_docs).explain()
    simhash.drop_near_duplicates(odd_docs).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
