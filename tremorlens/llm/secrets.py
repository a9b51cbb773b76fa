"""Finding secrets in texts: fixed rules, and a character network for what they miss.

Rules find assignments to password-like names, access keys, and long
hexadecimal numbers; their findings always stand. Every other long token with a
digit is a candidate. A small convolutional network in numpy reads all of it, in
overlapping views with the characters around them. It learns from all labelled
findings, is calibrated on findings it did not learn from, and reports a candidate
above the highest threshold that still recalls the wanted share of those secrets.

Findings are dealt to tasks in shares. Each task goes on training the same network
on its share, and the networks are averaged before the next pass.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlens.llm.running import running_totals
from tremorlens.llm.scratch import stored

KINDS = ("assign", "access", "hex", "model")
# What the rules look for: kind, pattern and least length (of the value, for assignments).
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII)
ASSIGN_VALUE = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
DIGIT = re.compile(r"[0-9]")

BEFORE, INSIDE, AFTER = 20, 28, 8  # characters the network sees
WIDTH = BEFORE + INSIDE + AFTER
RECALL = 0.95
EMBEDDED, FILTERS, SPAN = 8, 16, 5
ROUNDS, BATCH, RATE = 300, 128, 0.01
APART = 4  # every fourth finding is kept from training
SHARE = ROUNDS * BATCH // 2  # most findings of a label that a task sees in its rounds
FEWEST = 1000  # a label with fewer findings is learned whole in every share
PASSES = 10  # times that the networks of several shares are averaged
STEP = 1000  # logits are counted to a thousandth
SHAPES = {"embed": (97, EMBEDDED), "place": (WIDTH, EMBEDDED), "filters": (EMBEDDED * SPAN, FILTERS),
          "shift": (FILTERS,), "out": (FILTERS,), "bias": (1,)}


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` in characters, end exclusive, by start and then kind as listed."""
    found = []
    if "=" in text or ":" in text:
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= ASSIGN_VALUE]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, str, int | None]]:
    """``(start, end, view, label)`` for each view of every long token with a digit.

    Views overlap by half and cover the token, each with its surroundings. The label
    is 1 where a view touches an assignment or access key, 0 outside all known spans,
    and None where it touches a hexadecimal number; views inside one are left out.
    """
    found = []
    for m in CANDIDATE.finditer(text):
        if not DIGIT.search(m[0]):
            continue
        start, end = m.span()
        marks = bytearray(end - start)  # per character: 1 in a hexadecimal number, 2 in another known span
        for mark in (1, 2):
            for s, e, kind in known:
                if s < end and start < e and mark == (1 if kind == "hex" else 2):
                    s, e = max(s, start), min(e, end)
                    marks[s - start:e - start] = bytes([mark]) * (e - s)
        after = text[end:end + AFTER].ljust(AFTER, "\0")
        for at in range(start, max(start + 1, end - INSIDE // 2), INSIDE // 2):
            inside = text[at:min(end, at + INSIDE)]
            touched = set(marks[at - start:at - start + INSIDE])
            if touched != {1}:
                view = text[max(0, at - BEFORE):at].rjust(BEFORE, "\0") + inside.ljust(INSIDE, "\0") + after
                found.append((start, end, view, 1 if 2 in touched else None if touched == {0, 1} else 0))
    return found


def described(spans: list[tuple[int, int, str]]) -> str:
    """Spans as ``kind:start:end``, comma-joined."""
    return ",".join(f"{k}:{s}:{e}" for s, e, k in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))))


def _codes(views: list[str]) -> np.ndarray:
    """Printable ASCII as 1 to 95, other characters as 96, none as 0."""
    codes = np.frombuffer("".join(views).encode("utf-32-le", "surrogatepass"), "<u4").reshape(-1, WIDTH)
    return np.where(codes == 0, 0, np.where((codes >= 32) & (codes < 127), codes - 31, 96)).astype(np.int64)


@dataclass
class Network:
    """Embedding, one convolution with a maximum over places, and a linear layer."""

    w: dict[str, np.ndarray]
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 2.0

    def _forward(self, codes: np.ndarray) -> tuple:
        x = self.w["embed"][codes] + self.w["place"]
        seen = np.lib.stride_tricks.sliding_window_view(x, SPAN, axis=1).reshape(
            len(codes), WIDTH - SPAN + 1, -1)
        made = np.maximum(seen @ self.w["filters"] + self.w["shift"], 0)
        best = made.argmax(axis=1)
        top = np.take_along_axis(made, best[:, None], 1)[:, 0]
        return seen, best, top, top @ self.w["out"] + self.w["bias"][0]

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        seen, best, top, logits = self._forward(codes)
        d = (1 / (1 + np.exp(-logits)) - labels) / len(labels)
        d_top = d[:, None] * self.w["out"] * (top > 0)
        rows = np.arange(len(codes))[:, None]
        picked = seen[rows, best]  # what each filter saw where it was strongest
        d_filters = np.einsum("bfs,bf->sf", picked, d_top)
        d_seen = np.einsum("bf,sf->bfs", d_top, self.w["filters"]).reshape(*best.shape, EMBEDDED, SPAN)
        d_x = np.zeros((len(codes), WIDTH, EMBEDDED))
        for i in range(SPAN):
            np.add.at(d_x, (rows, best + i), d_seen[..., i])
        d_embed = np.zeros_like(self.w["embed"])
        np.add.at(d_embed, codes, d_x)
        return {"embed": d_embed, "place": d_x.sum(axis=0), "filters": d_filters,
                "shift": d_top.sum(axis=0), "out": top.T @ d, "bias": d.sum(keepdims=True)}

    def logits(self, views: list[str]) -> np.ndarray:
        codes = _codes(views)
        return np.concatenate([self._forward(codes[at:at + 1024])[3]
                               for at in range(0, len(codes), 1024)] or [np.zeros(0)])

    def probabilities(self, views: list[str]) -> np.ndarray:
        a, b = self.scale
        return 1 / (1 + np.exp(-np.clip(a * self.logits(views) + b, -30, 30)))


def _unpacked(flat: np.ndarray) -> dict[str, np.ndarray]:
    ends = np.cumsum([np.prod(shape) for shape in SHAPES.values()])
    return {k: part.reshape(shape) for (k, shape), part in zip(SHAPES.items(), np.split(flat, ends[:-1]))}


def _trained(packed: np.ndarray, codes: np.ndarray, y: np.ndarray, first: int, last: int, seed: int) -> np.ndarray:
    """Weights, and the means and squares of their gradients, after the rounds ``first`` to ``last``.

    Each round takes the next findings of either label, in an order drawn once.
    """
    rng = np.random.default_rng(seed)
    sides = [rng.permutation(np.flatnonzero(y == v)) for v in (0, 1)]
    weights, mean, square = packed.copy()
    net = Network(_unpacked(weights))
    for step in range(first, last):
        at = np.arange(step * BATCH // 2, (step + 1) * BATCH // 2)
        some = np.concatenate([side[at % len(side)] for side in sides])
        found = net.gradients(codes[some], y[some])
        g = np.concatenate([found[k].ravel() for k in SHAPES])
        mean = 0.9 * mean + 0.1 * g  # Adam
        square = 0.99 * square + 0.01 * g ** 2
        weights -= RATE * (mean / (1 - 0.9 ** (step + 1))) / (np.sqrt(square / (1 - 0.99 ** (step + 1))) + 1e-8)
    return np.stack((weights, mean, square))


def _fit(packed: np.ndarray, first: int, last: int):
    """Trains on one share of the findings."""
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("n")
        share = int(rows["share"].iloc[0])
        after = _trained(packed, _codes(rows["view"].tolist()), rows["label"].to_numpy(float), first, last, share)
        return pd.DataFrame({"share": [share], "packed": [after.tobytes()]})
    return fit


def _calibrated(net: Network, x: np.ndarray, label: np.ndarray, n: np.ndarray, recall: float) -> Network:
    """Scale and threshold by findings kept from training: ``n`` of each logit and label."""
    goal, share = np.where(label == 1, 0.98, 0.02), n / n.sum()
    a, b = 1.0, 0.0
    for _ in range(500):  # Platt scaling
        off = (1 / (1 + np.exp(-(a * x + b))) - goal) * share
        a, b = a - 0.05 * (off * x).sum(), b - 0.05 * off.sum()
    net.scale = (float(a), float(b))
    secret = label == 1
    p = 1 / (1 + np.exp(-np.clip(a * x[secret] + b, -30, 30)))
    order = np.argsort(p, kind="stable")
    up_to = np.cumsum(n[secret][order])
    # The highest threshold with the wanted recall, but never where a clean token is likelier.
    net.threshold = max(0.5, float(p[order][np.searchsorted(up_to, int((1 - recall) * up_to[-1]), "right")]))
    return net


def train(findings: DataFrame, recall: float = RECALL, seed: int = 5) -> Network | None:
    """Fit, calibrate and set the threshold on all labelled views; None if a label has under four.

    Equal findings count once. The same findings give the same network on every run.
    """
    each = stored(findings.where("label IN (0, 1)").select("view", "label").distinct(), "findings")
    known = {r["label"]: r["count"] for r in each.groupBy("label").count().collect()}
    if min(known.get(0, 0), known.get(1, 0)) < APART:
        return None
    placed = running_totals(each.withColumn("one", F.lit(1)), [F.col("label"), F.xxhash64("view"), F.col("view")],
                            {"n": "one"})
    shares = -(-max(known.values()) // SHARE)
    # A rare label goes to several shares, so that none is without it.
    copies = {label: min(shares, -(-shares * FEWEST // n)) for label, n in known.items()}
    last = F.when(F.col("label") == 1, copies[1]).otherwise(copies[0]) - 1
    placed = stored(placed.select("view", "label", "n", (F.col("n") % APART == 0).alias("apart"), F.explode(
        F.when(F.col("n") % APART == 0, F.array(F.lit(0).cast("long"))).otherwise(F.transform(
            F.sequence(F.lit(0), last), lambda i: (F.expr(f"n div {APART}") + i) % shares))).alias("share")), "shares")
    learned = placed.where("NOT apart")
    rng = np.random.default_rng(seed)
    packed = np.zeros((3, sum(int(np.prod(shape)) for shape in SHAPES.values())))
    packed[0] = rng.normal(0, 0.2, packed.shape[1])
    passes = 1 if shares == 1 else PASSES
    for i in range(passes):
        fitted = learned.groupBy("share").applyInPandas(
            _fit(packed, i * ROUNDS // passes, (i + 1) * ROUNDS // passes), "share long, packed binary").collect()
        # A few thousand numbers per share, added in the same order on every run.
        packed = sum(np.frombuffer(r["packed"]).reshape(packed.shape) for r in sorted(fitted)) / len(fitted)
    net = Network(_unpacked(packed[0]))

    def logits(views: pd.Series) -> pd.Series:
        return pd.Series(np.floor(np.clip(net.logits(views.tolist()), -30, 30) * STEP))
    counted = placed.where("apart").select("label", F.pandas_udf(logits, "double")("view").alias("x")).groupBy(
        "label", "x").count().orderBy("label", "x").collect()
    label, x, n = (np.array(c, float) for c in zip(*counted))
    return _calibrated(net, x / STEP, label, n, recall)


_SPANS = "array<struct<start:int,end:int,kind:string>>"
_VIEWS = "array<struct<start:int,end:int,view:string,label:int>>"


def _scan(texts: pa.Array) -> pa.Array:
    spans, views = [], []
    for t in texts:
        text = t.as_py() or ""
        known = rule_spans(text)
        spans.append([dict(zip(("start", "end", "kind"), s)) for s in known])
        views.append([dict(zip(("start", "end", "view", "label"), c)) for c in candidates(text, known)])
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
    view = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("view", pa.string()), ("label", pa.int32())])
    return pa.StructArray.from_arrays([pa.array(spans, pa.list_(span)), pa.array(views, pa.list_(view))],
                                      ["spans", "views"])


def _report(net: Network | None):
    def of(spans: pa.Array, views: pa.Array) -> pa.Array:
        known = [[(s["start"], s["end"], s["kind"]) for s in row] for row in spans.to_pylist()]
        # Views that touch an assignment or access key show what is known already.
        fresh = [(i, v) for i, row in enumerate(views.to_pylist()) for v in row if v["label"] != 1]
        every = [list(row) for row in known]
        if net and fresh:
            scores = net.probabilities([v["view"] for _, v in fresh])
            # A candidate counts as its likeliest view.
            for i, start, end in {(i, v["start"], v["end"]) for (i, v), p in zip(fresh, scores)
                                  if p >= net.threshold}:
                every[i].append((start, end, "model"))
        columns = [[described(row) for row in known], [described(row) for row in every]]
        return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns], ["base", "spans"])
    return F.arrow_udf(of, "base string, spans string")


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 findings: DataFrame | None = None, recall: float = RECALL) -> DataFrame:
    """Per row: key, ``base`` (spans found by rule) and ``spans`` (all), as ``kind:start:end``.

    ``findings`` gives labelled views (``view``, ``label``) to learn from; without
    it, the rules label the candidates of ``docs`` themselves. All of them are used.
    Null counts as an empty text, which has no spans; an empty table gives no rows.
    """
    scanned = stored(docs.select(F.col(key).alias("key"), F.arrow_udf(
        _scan, f"spans {_SPANS}, views {_VIEWS}")(F.col(text)).alias("found")).select("key", "found.*"), "found")
    if findings is None:
        findings = scanned.select(F.explode("views").alias("v")).select("v.view", "v.label")
    net = train(findings, recall)
    return scanned.select(F.col("key").alias(key), _report(net)("spans", "views").alias("r")).select(key, "r.*")

