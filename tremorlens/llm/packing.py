"""Packing documents into training sequences of several context lengths.

1. Every full window of the longest context that a document fills is a
   sequence of its own. What is left of it (its rest) is shorter than that.
2. Rests longer than a threshold own a sequence each, in the shortest tier
   (context length) that holds them. The gaps behind them are laid end to end
   on one line, the shorter rests on another; where the two lines overlap, a
   piece of a short rest fills a gap. The threshold is the smallest at which
   the short rests suffice for all gaps, read off a histogram of the rests.
3. Short rests that remain are cut into full windows of the longest context.

So every sequence but the last is exactly as long as its tier. Sequences are
numbered tier by tier and dealt to steps of equally many tokens.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlens.llm.running import running_totals
from tremorlens.llm.scratch import stored
from tremorlens.llm.tokens import id_width, token_ids

TIERS = (4096, 2048, 1024, 512, 256, 128)
STEP_TOKENS = 1 << 19
END_ID = 2


def _tier(rest: int, tiers: tuple) -> int:
    return min(t for t in tiers if t >= rest)


def _threshold(counts: dict[int, int], tiers: tuple) -> int:
    """The smallest rest up to which the rests can fill the gaps behind all longer ones."""
    gaps = sum(n * (_tier(rest, tiers) - rest) for rest, n in counts.items())
    supply = 0
    for rest in sorted(counts):
        if supply >= gaps:
            return rest - 1
        gaps -= counts[rest] * (_tier(rest, tiers) - rest)
        supply += counts[rest] * rest
    return max(counts, default=0)


def plan_pieces(lengths: DataFrame, tiers: tuple = TIERS,
                step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Where the tokens of each document go.

    ``lengths`` has ``key``, a unique ``row`` and the token count ``n``. Returns
    per piece ``row``, ``start``, ``length``, ``sequence_id``, ``offset``,
    ``context`` and ``step``.
    """
    size = max(tiers)
    cut = lengths.select("key", "row", F.expr(f"n div {size}").alias("whole"),
                         (F.col("n") % size).alias("rest"))
    # One row per possible rest, fewer than the longest context has tokens.
    seen = cut.groupBy("rest").agg(F.count("*").alias("n"), F.sum("whole").alias("whole")).collect()
    counts = {r["rest"]: r["n"] for r in seen if r["rest"]}
    short = _threshold(counts, tiers)
    owners = {t: sum(n for rest, n in counts.items() if rest > short and _tier(rest, tiers) == t)
              for t in tiers}
    gaps = sum(n * (_tier(rest, tiers) - rest) for rest, n in counts.items() if rest > short)
    fill = sum(n * rest for rest, n in counts.items() if rest <= short)
    whole = sum(r["whole"] for r in seen)
    further = -(-(fill - gaps) // size) if fill > gaps else 0

    # Sequence numbers and steps: the longest tier first, each tier in one run.
    first, first_step, at, step = {}, {}, 0, 0
    for t in sorted(tiers, reverse=True):
        first[t], first_step[t] = at, step
        many = owners[t] + (whole + further if t == size else 0)
        at, step = at + many, step + -(-many // max(1, step_tokens // t))

    tier = reduce(lambda c, t: F.when(F.col("rest") <= t, t).otherwise(c), sorted(tiers, reverse=True)[1:],
                  F.lit(size))
    owns = F.col("rest") > short
    placed = cut.withColumn("tier", tier).withColumns(
        {"gap": F.when(owns, F.col("tier") - F.col("rest")).otherwise(0),
         "short": F.when(owns, 0).otherwise(F.col("rest"))}
        | {f"own{t}": (owns & (F.col("tier") == t)).cast("int") for t in tiers})
    placed = stored(running_totals(
        placed, [F.col("key"), F.col("row")],
        {"whole_before": "whole", "gap_before": "gap", "short_before": "short"}
        | {f"own{t}_before": f"own{t}" for t in tiers}), "placed")
    begin = F.col("whole") * size

    def piece(start: Column, length: Column, sequence: Column, offset: Column,
              context: Column) -> list[Column]:
        return [F.col("row"), start.cast("long").alias("start"), length.cast("long").alias("length"),
                sequence.cast("long").alias("sequence_id"), offset.cast("long").alias("offset"),
                context.cast("int").alias("context")]

    windows = placed.where("whole > 0").withColumn("k", F.explode(F.expr("sequence(0L, whole - 1)")))
    windows = windows.select(piece(F.col("k") * size, F.lit(size), F.col("whole_before") + F.col("k"),
                                   F.lit(0), F.lit(size)))
    own_sequence = reduce(
        lambda c, t: F.when(F.col("tier") == t, F.col(f"own{t}_before") + first[t]
                            + (whole if t == size else 0)).otherwise(c), tiers, F.lit(None))
    owned = placed.where(owns).withColumn("sequence", own_sequence)
    own = owned.select(piece(begin, F.col("rest"), F.col("sequence"), F.lit(0), F.col("tier")))

    # Gaps and short rests are shorter than a block, so each lies in two blocks at most.
    def blocks(before: str, long: str) -> Column:
        return F.explode(F.expr(f"sequence({before} div {size}, ({before} + {long} - 1) div {size})"))

    holes = owned.where("gap > 0").select(
        blocks("gap_before", "gap").alias("block"), F.col("gap_before").alias("g0"),
        (F.col("gap_before") + F.col("gap")).alias("g1"), F.col("rest").alias("filled"), "tier",
        "sequence")
    shorts = placed.where("short > 0")
    fillers = shorts.where(F.col("short_before") < gaps).select(
        blocks("short_before", "short").alias("block"), "row", "whole",
        F.col("short_before").alias("f0"), (F.col("short_before") + F.col("short")).alias("f1"))
    lo, hi = F.greatest("f0", "g0"), F.least("f1", "g1")
    filled = (fillers.join(holes, "block").where(lo < hi)
              .where(F.floor(lo / F.lit(size)) == F.col("block"))  # once per overlap
              .select(piece(begin + lo - F.col("f0"), hi - lo, F.col("sequence"),
                            F.col("filled") + lo - F.col("g0"), F.col("tier"))))

    after = shorts.where(F.col("short_before") + F.col("short") > gaps).withColumns({
        "p0": F.greatest(F.col("short_before") - gaps, F.lit(0)),
        "p1": F.col("short_before") + F.col("short") - gaps})
    after = after.withColumn("k", F.explode(F.expr(f"sequence(p0 div {size}, (p1 - 1) div {size})")))
    lo, hi = F.greatest(F.col("p0"), F.col("k") * size), F.least(F.col("p1"), (F.col("k") + 1) * size)
    rest = after.select(piece(begin + F.col("short") - (F.col("p1") - lo), hi - lo,
                              F.col("k") + whole + owners[size], lo - F.col("k") * size, F.lit(size)))

    steps = reduce(lambda c, t: F.when(F.col("context") == t, F.floor(
        (F.col("sequence_id") - first[t]) / max(1, step_tokens // t)) + first_step[t]).otherwise(c),
        tiers, F.lit(None))
    return (windows.union(own).union(filled).union(rest)
            .withColumn("step", steps.cast("long")))


def _cut(width: int):
    """Slices of a document's ids, as unsigned 32-bit numbers."""
    dtype = np.dtype(f"<u{width}")

    def of(ids: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
        out = []
        for i, s, n in zip(ids, starts, lengths):
            own = np.frombuffer(i.as_py(), dtype)
            out.append([own[a:a + k].astype("<u4").tobytes() for a, k in zip(s.as_py(), n.as_py())])
        return pa.array(out, pa.list_(pa.binary()))
    return F.arrow_udf(of, "array<binary>")


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
         end_id: int = END_ID, tiers: tuple = TIERS, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """All documents as pieces of sequences.

    Per piece: key, ``start`` (ids of its document before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit numbers), ``doc_tokens``,
    ``sequence_id``, ``offset`` there, the sequence's ``context`` length and its
    ``step``. ``tokenizer`` is the JSON text of a tokenizer file; every document
    ends with ``end_id``, so an empty or null text has one id. Repeated rows are
    packed like any others. An empty table gives no pieces.
    """
    width = id_width(tokenizer)
    tokens = stored(docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"),
                                token_ids(F.col(text), tokenizer, end_id).alias("ids"))
                    .withColumn("n", F.expr(f"length(ids) div {width}")), "tokens")
    pieces = plan_pieces(tokens.select("key", "row", F.col("n").cast("long")), tiers, step_tokens)
    columns = ["start", "length", "sequence_id", "offset", "context", "step"]
    listed = pieces.groupBy("row").agg(F.collect_list(F.struct(*columns)).alias("pieces"))
    cut = tokens.join(listed, "row").withColumn(
        "cut", _cut(width)("ids", F.col("pieces.start"), F.col("pieces.length")))
    return (cut.select("key", F.col("n").cast("long").alias("doc_tokens"),
                       F.inline(F.arrays_zip("pieces", "cut")))
            .select(F.col("key").alias(key), "pieces.start", "pieces.length",
                    F.col("cut").alias("ids"), "doc_tokens", "pieces.sequence_id", "pieces.offset",
                    "pieces.context", "pieces.step"))
