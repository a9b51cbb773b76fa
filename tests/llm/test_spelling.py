"""Spelling variants against a comparison of all words."""

from __future__ import annotations

from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from tremorlens.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


@given(st.integers(0, 3), st.integers(3, 5), st.sets(st.text("abé", min_size=5, max_size=5), max_size=30))
def test_scan_finds_every_pair(shared, length, tails):
    words = sorted({("ba" * 2)[:shared] + t[:length + (t[-1] == "a") - shared] for t in tails})
    want = [(i, j) for i, a in enumerate(words) if len(a) == length
            for j, b in enumerate(words) if one_edit_apart(a, b)]
    assert sorted(spelling.one_edit(words, length, shared)) == want


def test_forms_and_roots(spark):
    # Made-up words: a chain of ever more frequent spellings, a tie, and words left out.
    counts = {"colours": 1, "colour": 150, "colur": 30, "colr": 6, "harbor": 10, "harbar": 50, "harber": 50,
              "rare": 4, "x": 99, "éclair": 5, "eclair": 24, "lonely": 7}
    rows = [(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1)]
    words = spark.createDataFrame(rows, "word string, n int")
    got = {r.word: r for r in spelling.group_spellings(words, min_length=4).collect()}
    kept = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 4}
    assert {w: r.n for w, r in got.items()} == kept
    assert {w: r.n_near for w, r in got.items()} == {
        w: sum(one_edit_apart(w, v) for v in kept) for w in kept}
    assert {w: (r.form, r.form_n) for w, r in got.items() if r.form} == {
        "colr": ("colur", 30), "colur": ("colour", 150), "harbor": ("harbar", 50)}
    assert Counter(r.root for r in got.values())["colour"] == 3
    assert spelling.group_spellings(words.limit(0)).count() == 0


def test_letter_runs(spark):
    texts = spark.createDataFrame([("Été d'ÀB ſx2y",), (None,), ("12",)], "text string")
    assert [r[0] for r in texts.select(spelling.letter_runs("text")).collect()] == ["Été d Àb x y", None, ""]
