"""Toxicity scores from a bidirectional gated recurrent network, in numpy.

Every word enters with what its spelling tells: how much more often the word
itself, its beginnings and its character 4-grams occur in toxic than in clean
labelled texts. The network reads overlapping windows of words in both
directions, pools its states by attention, and gives each window a logit. A
text's score is that of its worst window, so one insult in a long text counts.

Training sees labels of whole texts only: in each text the currently worst
window carries the gradient.
"""

from __future__ import annotations

import uuid
from array import array
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlens.llm.words import kept, word_blocks

WINDOW, STRIDE = 40, 36  # words
HIDDEN = 8
THRESHOLD = 0.7
# The labelled sample a model is fitted on: texts per label, and their longest length.
SAMPLE = 1200
SAMPLE_CHARS = 50_000
PASSES, STEPS_PER_PASS, BATCH, RATE = 2, 60, 192, 0.03
# Words remembered per Python worker, about 80 MB.
REMEMBERED = 250_000
STARTS = (3, 4, 5)  # characters that a word may begin with
INPUTS = 3 + len(STARTS)
_PRIOR = 5.0  # texts' worth of doubt about a feature
PART = 64  # most characters of a word that are read as one
_STRIP = ".,;:!?\"'()[]{}*-_<>…«»¿¡"


def _parts(words: list[bytes]) -> list[bytes]:
    """The words, but those longer than ``PART`` split at other white space and into half-overlapping parts.

    Texts without spaces, such as Chinese ones, are read whole this way.
    """
    if len(max(words, key=len, default=b"")) <= PART:
        return words
    out = []
    for word in words:
        if len(word) <= PART or len(bare := word.decode().strip(_STRIP)) <= PART:
            out.append(word)
            continue
        for piece in bare.split():
            out += [piece[at:at + PART].encode() for at in range(0, max(1, len(piece) - PART // 2), PART // 2)]
    return out


def _spelling(word: str) -> tuple[str, list[str], list[str]]:
    """The bare word, its beginnings (of more than themselves), and its 4-grams, as feature names."""
    word = word.lower().strip(_STRIP)
    return "=" + word, ["^" + word[:n] for n in STARTS if n < len(word)], [
        word[i:i + 4] for i in range(len(word) - 3)]


def _features(texts: list[set[bytes]]) -> tuple[list[np.ndarray], list[str]]:
    """Per text, the numbers of all features its words have; and the features' names."""
    numbers: dict[str, int] = {}
    of = {}
    for word in set().union(*texts):
        whole, starts, grams = _spelling(word.decode())
        of[word] = np.array([numbers.setdefault(f, len(numbers)) for f in (whole, *starts, *grams)])
    none = [np.zeros(0, np.int64)]
    return [np.unique(np.concatenate(none + [of[w] for w in words])) for words in texts], list(numbers)


def _evidence(texts: list[np.ndarray], labels: np.ndarray, names: list[str]) -> dict[str, float]:
    """Per feature, how the share of toxic texts among those with it differs, as a logarithm."""
    seen, toxic, share = np.zeros(len(names)), np.zeros(len(names)), float(np.mean(labels))
    for features, label in zip(texts, labels):
        seen[features] += 1
        toxic[features] += label
    found = np.log((toxic + _PRIOR * share) / (seen + _PRIOR) / share)
    return {names[i]: float(found[i]) for i in np.flatnonzero((seen >= 3) & (abs(found) > 0.05))}


def _inputs(word: bytes, evidence: dict[str, float]) -> tuple[float, ...]:
    whole, starts, grams = _spelling(word.decode())
    get = evidence.get
    known = [get(g, 0.0) for g in grams] or (0.0,)
    begins = [get(s, 0.0) for s in starts]
    return (get(whole, 0.0), max(known), sum(known) / len(known), *begins,
            *(0.0,) * (len(STARTS) - len(begins)))


class _Words(dict):
    """Numbers words from 1 as they come up, and keeps their inputs; 0 is no word."""

    def __init__(self, evidence: dict[str, float]):
        super().__init__()
        self.evidence, self.new = evidence, array("f", (0.0,) * INPUTS)

    def __missing__(self, word: bytes) -> int:
        self.new.extend(_inputs(word, self.evidence))
        self[word] = n = len(self) + 1
        return n

    def taken(self) -> np.ndarray:
        """The inputs of all words that are new since the last call."""
        new, self.new = self.new, array("f")
        return np.frombuffer(new, np.float32).reshape(-1, INPUTS)

    def ids(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(x: np.ndarray, there: np.ndarray, u: np.ndarray, tape: list | None = None) -> np.ndarray:
    """States of a gated recurrent layer over projected inputs (time, window, 3 * HIDDEN)."""
    h, states = np.zeros((x.shape[1], HIDDEN), np.float32), []
    for a, m in zip(x, there):
        g = h @ u
        zr = _sigmoid(a[:, :2 * HIDDEN] + g[:, :2 * HIDDEN])
        z, r, q = zr[:, :HIDDEN], zr[:, HIDDEN:], g[:, 2 * HIDDEN:]
        n = np.tanh(a[:, 2 * HIDDEN:] + r * q)
        if tape is not None:
            tape.append((h, z, r, q, n))
        h = h + m * (1 - z) * (n - h)
        states.append(h)
    return np.stack(states)


def _read_back(d_states: np.ndarray, there: np.ndarray, u: np.ndarray, tape: list):
    """Gradients of :func:`_read` for its inputs and its matrix."""
    d_h, d_u, d_x = np.zeros_like(d_states[0]), np.zeros_like(u), []
    for d, m, (h, z, r, q, n) in zip(d_states[::-1], there[::-1], tape[::-1]):
        d = d + d_h
        d_z = d * m * (h - n) * z * (1 - z)
        d_n = d * m * (1 - z) * (1 - n * n)
        d_r = d_n * q * r * (1 - r)
        d_g = np.concatenate([d_z, d_r, d_n * r], axis=1)
        d_x.append(np.concatenate([d_z, d_r, d_n], axis=1))
        d_u += h.T @ d_g
        d_h = d * (1 - m * (1 - z)) + d_g @ u.T
    return np.stack(d_x[::-1]), d_u


@dataclass
class Model:
    """Evidence per feature, the network's weights, and the calibration of its logits."""

    evidence: dict[str, float]
    weights: dict[str, np.ndarray]
    scale: tuple[float, float] = (1.0, 0.0)
    name: str = field(default_factory=lambda: uuid.uuid4().hex)
    _words: _Words | None = field(default=None, repr=False)
    _table: np.ndarray | None = field(default=None, repr=False)  # projected inputs by number
    _filled: int = 0

    def __getstate__(self):
        return {**self.__dict__, "_words": None, "_table": None, "_filled": 0}

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The score of each text, from all of its windows."""
        worst, queue, size = np.full(len(texts), -np.inf), [], 0
        for i, text in enumerate(texts):
            if self._words is None or len(self._words) > REMEMBERED:
                self._flush(queue, worst)
                queue, size = [], 0
                self._words, self._filled = _Words(self.evidence), 0
            carry = np.zeros(0, np.int64)
            for block in word_blocks(text):
                ids = np.concatenate([carry, self._words.ids(_parts(block))])
                whole = max(0, (len(ids) - WINDOW) // STRIDE)  # the rest may go on in the next block
                if whole:
                    queue.append((i, np.lib.stride_tricks.sliding_window_view(ids, WINDOW)[
                        :whole * STRIDE:STRIDE]))
                    size += whole
                carry = ids[whole * STRIDE:]
                if size > 32768:
                    self._flush(queue, worst)
                    queue, size = [], 0
            queue.append((i, _windows(carry)))
            size += len(queue[-1][1])
        self._flush(queue, worst)
        a, b = self.scale
        return 1 / (1 + np.exp(-np.clip(a * worst + b, -30, 30)))

    def _flush(self, queue: list, worst: np.ndarray) -> None:
        if not queue:
            return
        new = self._words.taken()
        end = self._filled + len(new)
        if self._table is None or end > len(self._table):
            # Memory that no word has reached yet is not taken from the machine.
            grown = np.zeros((max(2 * REMEMBERED, 2 * end), 6 * HIDDEN), np.float32)
            if self._filled:
                grown[:self._filled] = self._table[:self._filled]
            self._table = grown
        for at in range(0, len(new), 10_000):
            part = new[at:at + 10_000]
            self._table[self._filled:self._filled + len(part)] = part @ self.weights["x"] + self.weights["b"]
            self._filled += len(part)
        ids = np.concatenate([w for _, w in queue])
        owner = np.repeat([i for i, _ in queue], [len(w) for _, w in queue])
        for at in range(0, len(ids), 512):  # small enough for the processor's cache
            part = np.ascontiguousarray(ids[at:at + 512].T)
            logits = _logits(self._table[part], part, self.weights)
            np.maximum.at(worst, owner[at:at + 512], logits)


def _logits(x: np.ndarray, ids: np.ndarray, w: dict, tape: dict | None = None) -> np.ndarray:
    """Window logits from projected inputs (time, window, 6 * HIDDEN)."""
    there = (ids != 0)[..., None].astype(np.float32)
    tapes = ([], []) if tape is not None else (None, None)
    ahead = _read(x[..., :3 * HIDDEN], there, w["u0"], tapes[0])
    back = _read(x[::-1, :, 3 * HIDDEN:], there[::-1], w["u1"], tapes[1])[::-1]
    h = np.concatenate([ahead, back], axis=2)
    weight = np.exp(np.clip(h @ w["attend"], -20, 20)) * there[..., 0]
    weight /= np.maximum(weight.sum(axis=0), 1e-9)
    pooled = (weight[..., None] * h).sum(axis=0)
    if tape is not None:
        tape.update(there=there, tapes=tapes, h=h, weight=weight, pooled=pooled)
    return pooled @ w["out"] + w["bias"][0]


def _gradients(inputs: np.ndarray, ids: np.ndarray, labels: np.ndarray, cost: np.ndarray,
               w: dict) -> dict:
    """Gradients of the weighted log loss over windows (time, window, INPUTS)."""
    tape: dict = {}
    logits = _logits(inputs @ w["x"] + w["b"], ids, w, tape)
    d = ((_sigmoid(logits) - labels) * cost / cost.sum()).astype(np.float32)
    h, weight, there = tape["h"], tape["weight"], tape["there"]
    d_pooled = d[:, None] * w["out"]
    d_weight = (h * d_pooled).sum(axis=2)
    d_attend = weight * (d_weight - (weight * d_weight).sum(axis=0))
    d_h = weight[..., None] * d_pooled + d_attend[..., None] * w["attend"]
    d_x0, d_u0 = _read_back(d_h[..., :HIDDEN], there, w["u0"], tape["tapes"][0])
    d_x1, d_u1 = _read_back(d_h[::-1, :, HIDDEN:], there[::-1], w["u1"], tape["tapes"][1])
    d_x = np.concatenate([d_x0, d_x1[::-1]], axis=2)
    return {"x": np.einsum("tbi,tbj->ij", inputs, d_x), "b": d_x.sum(axis=(0, 1)), "u0": d_u0, "u1": d_u1,
            "attend": np.einsum("tb,tbh->h", d_attend, h), "out": tape["pooled"].T @ d,
            "bias": d.sum(keepdims=True)}


def _windows(ids: np.ndarray) -> np.ndarray:
    """Overlapping windows over all words, the last one filled up with 0."""
    starts = range(0, max(1, len(ids) - WINDOW + STRIDE), STRIDE)
    filled = np.pad(ids, (0, starts[-1] + WINDOW - len(ids)))
    return np.lib.stride_tricks.sliding_window_view(filled, WINDOW)[::STRIDE]


def train(texts: list[bytes], labels: list[int], share: float | None = None,
          seed: int = 3) -> Model | None:
    """Fit a model; None if the texts don't hold both labels.

    ``share`` is that of toxic texts where the model will be used, if it differs
    from the sample's.

    Evidence is gathered on one half of the texts for the windows of the other
    half, so the network learns how far to trust it on texts it didn't see.
    """
    y = np.array(labels, np.float32)
    if len(y) < 4 or y.min() == y.max():
        return None
    rng = np.random.default_rng(seed)
    words = [_parts(t.split()) for t in texts]
    half = rng.permutation(len(y)) % 2
    features, names = _features([set(w) for w in words])
    tables, ids, owner, known = [], [], [], 0
    for side in (0, 1):
        others = np.flatnonzero(half != side)
        if y[others].min() == y[others].max():
            return None
        numbers = _Words(_evidence([features[i] for i in others], y[others], names))
        for i in np.flatnonzero(half == side):
            windows = _windows(numbers.ids(words[i]))
            ids.append(np.where(windows, windows + known, 0))
            owner += [i] * len(windows)
        tables.append(numbers.taken()[side:])  # one row for no word is enough
        known = len(numbers)
    table, ids, owner = np.concatenate(tables), np.concatenate(ids).T, np.array(owner)
    w = {"x": rng.normal(0, 0.4, (INPUTS, 6 * HIDDEN)), "b": np.zeros(6 * HIDDEN),
         "u0": rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN)), "u1": rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN)),
         "attend": rng.normal(0, 0.3, 2 * HIDDEN), "out": rng.normal(0, 0.3, 2 * HIDDEN),
         "bias": np.zeros(1)}
    w = {k: v.astype(np.float32) for k, v in w.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    cost = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())).astype(np.float32)
    rank, step = table.sum(axis=1)[ids].max(axis=0), 0
    for _ in range(PASSES):
        order = np.lexsort((rank, owner))
        worst = order[np.append(np.diff(owner[order]) > 0, True)]  # one window per text
        for _ in range(STEPS_PER_PASS):
            step += 1
            some = rng.choice(worst, min(BATCH, len(worst)), replace=False)
            g = _gradients(table[ids[:, some]], ids[:, some], y[owner[some]], cost[owner[some]], w)
            for k in w:  # Adam
                mean[k] = 0.9 * mean[k] + 0.1 * g[k]
                square[k] = 0.99 * square[k] + 0.01 * g[k] ** 2
                w[k] = w[k] - RATE * (mean[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
        projected = table @ w["x"] + w["b"]
        rank = np.concatenate([_logits(projected[part], part, w)
                               for part in np.array_split(ids, len(owner) // 512 + 1, axis=1)])
    worst = np.full(len(y), -np.inf)
    np.maximum.at(worst, owner, rank)
    a, b = _calibrated(worst, y)
    if share:
        b += float(np.log(share / (1 - share) * (1 - y.mean()) / y.mean()))
    return Model(_evidence(features, y, names), w, (a, b))


def _calibrated(logits: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that make the scores probabilities (Platt), by gradient steps."""
    goal = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2))
    middle, spread = logits.mean(), logits.std() + 1e-6
    x, a, b = (logits - middle) / spread, 1.0, 0.0
    for _ in range(500):
        off = _sigmoid(a * x + b) - goal
        a, b = a - (off * x).mean(), b - off.mean()
    return float(a / spread), float(b - a * middle / spread)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
        label: str = "toxic", sample: int = SAMPLE) -> Model | None:
    """Fit a model on at most ``sample`` texts of each label (0 and 1), the same on every run.

    Null labels and texts, and texts over ``SAMPLE_CHARS``, are not used.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("_key")).agg(
        F.max(label).alias("_label"))
    counts = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    if len(counts) < 2:
        return None
    picked = [known.where(F.col("_label") == v).orderBy(F.xxhash64("_key"), "_key").limit(sample)
              for v in (0, 1)]
    # At most two times ``sample`` rows.
    rows = (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
            .join(F.broadcast(picked[0].union(picked[1])), "_key")
            .where(F.length("_text") <= SAMPLE_CHARS).groupBy("_key", "_label")
            .agg(F.min("_text").alias("_text")).orderBy("_key").toPandas())
    return train([t.encode() for t in rows["_text"]], rows["_label"].tolist(),
                 counts[1] / (counts[0] + counts[1]))


def score(text: Column, model: Model | None) -> Column:
    """Score of a text column, 0 to 1; null counts as empty. Without a model, 0."""
    if model is None:
        return F.lit(0.0)

    def of(texts: pa.Array) -> pa.Array:
        # The copy of the model that this process used last has met many words already.
        known = kept(model.name, lambda: model)
        return pa.array(known.scores([t.as_py() or b"" for t in texts.cast(pa.binary())]), pa.float64())
    return F.arrow_udf(of, "double")(text)


def drop_toxic(docs: DataFrame, model: Model | None, text: str = "text",
               threshold: float = THRESHOLD) -> DataFrame:
    """The rows whose text scores below ``threshold``."""
    return docs.where(score(F.col(text), model) < threshold)
