"""Spelling variants: words of a vocabulary that are one edit apart, and the usual form of each.

An edit inserts, deletes or replaces one code point. Two words one edit apart
share their first or their last half, so the vocabulary is dealt out by these
halves, once as written and once reversed. A group of words with one half in
common is a sorted list. Each of its words is compared with the list by banded
dynamic programming: neighbours in the list share a prefix, so their rows of the
edit matrix up to there are kept, and all words behind a prefix that already
needs more than one edit are skipped. A group holds words of two lengths with
half of their letters fixed, so it stays small however frequent its words are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlens.llm.scratch import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 6
MIN_COUNT = 5
# A form is at least so many times as frequent as its variant.
RATIO = 5


def letter_runs(text: Column | str) -> Column:
    """The maximal runs of Latin letters in a text, with A to Z in lower case."""
    return F.translate(F.array_join(F.regexp_extract_all(text, F.lit(f"({LETTERS})")), " "),
                       ascii_uppercase, ascii_lowercase)


def one_edit(words: list[str], length: int, shared: int) -> Iterator[tuple[int, int]]:
    """Index pairs of words one edit apart, the first of them ``length`` long.

    ``words`` are distinct, sorted, ``length`` or one more long, and equal in their
    first ``shared`` code points.
    """
    lcp = [len(commonprefix(pair)) for pair in zip(words, words[1:])] + [-1]
    for i, query in enumerate(words):
        if len(query) != length:
            continue
        q = query + "\0\0"
        # Least edits from a word's first d letters to the first d - 1, d and d + 1 of the query.
        rows = {shared: (1, 0, 1)}
        known, j, end = shared, 0, len(words)
        while j < end:
            word = words[j]
            a, b, c = rows[known]
            for d in range(known, len(word)):
                letter = word[d]
                a = min(a + (q[d - 1] != letter), b + 1)
                b = min(b + (q[d] != letter), c + 1, a + 1)
                c = min(c + (q[d + 1] != letter), b + 1)
                known = d + 1
                if a > 1 and b > 1 and c > 1:
                    break
                rows[known] = a, b, c
            else:
                if (b if len(word) == length else a) == 1:
                    yield i, j
                known += 1  # no later word starts with the whole of this one and is as near
            # Skip all words that share the prefix found too far away.
            while lcp[j] >= known:
                j += 1
            known = min(lcp[j], known - 1)
            j += 1
    return


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each group; rows come sorted by length, side, half and word."""
    def found(key: tuple, words: list[str], counts: list[int]) -> pa.RecordBatch:
        length, reverse, half = key
        spelled = [w[::-1] for w in words] if reverse else words
        out = []
        for i, j in one_edit(words, length, len(half)):
            out.append((spelled[i], spelled[j], counts[j]))
            if len(words[j]) > length:  # not a query of this group
                out.append((spelled[j], spelled[i], counts[i]))
        columns = zip(*out) if out else ([], [], [])
        return pa.record_batch([pa.array(list(c), t) for c, t in zip(
            columns, (pa.string(), pa.string(), pa.int64()))], names=["word", "near", "near_n"])

    key, words, counts = None, [], []
    for batch in batches:
        for *own, word, n in zip(*(c.to_pylist() for c in batch.columns)):
            if tuple(own) != key:
                if len(words) > 1:
                    yield found(key, words, counts)
                key, words, counts = tuple(own), [], []
            words.append(word)
            counts.append(n)
    if len(words) > 1:
        yield found(key, words, counts)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every two words one edit apart, in both directions.

    ``vocabulary`` has distinct words of two or more code points, and ``n``.
    """
    size = F.char_length("word")
    sides = F.explode(F.array(*(F.struct(length.alias("length"), F.lit(back).alias("back"), spelled.alias("spelled"))
                                for length in (size, size - 1)
                                for back, spelled in ((False, F.col("word")), (True, F.reverse("word"))))))
    dealt = (vocabulary.select("n", sides.alias("_s")).select("_s.*", "n")
             .select("length", "back", F.expr("left(spelled, length div 2)").alias("half"), "spelled", "n"))
    group = ["length", "back", "half"]
    return (dealt.repartition(*group).sortWithinPartitions(*group, "spelled")
            .mapInArrow(_pairs, "word string, near string, near_n long").distinct())


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """``word, root`` of each word with a form; every pass doubles the forms followed."""
    links = stored(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "forms")
    # Counts grow by RATIO from form to form, which bounds their number.
    hops = math.log(max(most, 1), RATIO)
    for _ in range(math.ceil(math.log2(hops + 1))):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        links = stored(links.join(further, "root", "left")
                       .select("word", F.coalesce("_next", "root").alias("root")), "forms")
    return links


def group_spellings(words: DataFrame, min_length: int = MIN_LENGTH,
                    min_count: int = MIN_COUNT) -> DataFrame:
    """The usual form of every word.

    ``words`` has one row per occurrence of a ``word``; nulls and words of under
    ``min_length`` (at least 2) code points or ``min_count`` occurrences are left out,
    other columns are ignored. Returns ``word``; ``n``, its occurrences; ``n_near``,
    how many words are one edit away; ``form``, the most frequent of these (the
    smallest on ties) if it is at least ``RATIO`` times as frequent, and ``form_n``;
    ``root``, the word at the end of the chain of forms. No words give no rows.
    """
    counted = (words.where(F.char_length("word") >= max(2, min_length)).groupBy("word")
               .agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    vocabulary = stored(counted, "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("_best"))
    usual = -F.col("_best.less") >= RATIO * F.col("n")
    forms = stored(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("_best.near")).alias("form"),
        F.when(usual, -F.col("_best.less")).alias("form_n")), "spellings")
    most = forms.agg(F.max("n")).first()[0] or 0
    return (forms.join(_roots(forms, most), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
