"""Find secrets in whole texts: fixed patterns, then a small character network.

Three patterns always report: assignments of passwords and tokens, cloud access keys,
and long hexadecimal strings.  Candidates for the network are all other runs of 16 or more
key characters, and those of 8 or more that hold a digit and a letter or a capital inside.
A convolutional network reads a candidate's characters and those around it and adds the
ones that look like secrets.

The network learns from all of the patterns' findings and from all candidates that no
pattern reports.  They are dealt into parts; in each round every part trains the network on
all its pieces, and the parts' weights are averaged.  Since the findings have few shapes,
made-up keys of many alphabets and lengths join them, and made-up names, dates and numbers
join the other side, both in surroundings taken from the texts.  A quarter of the pieces is
held out; all of these calibrate the scores (Platt scaling) and set the threshold: the
highest one that still finds ``LEAST_RECALL`` of the held-out secrets.  Every span has its
score, for callers that want fewer.

Positions are code points, ends exclusive.  NULL texts have no spans.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.session import materialize

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "learned")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(
    r"(?<![A-Za-z0-9+/_=-])(?:[A-Za-z0-9+/_=-]{16,}"
    r"|(?=[0-9+/_=-]*[A-Za-z])(?=[A-Za-z+/_=-]*[0-9]|[A-Za-z+/_=-]*[a-z][A-Z])[A-Za-z0-9+/_=-]{8,15})")
_WORDS = ("password", "passwd", "secret", "token", "api")

# Pieces of one part, about, unless there are more than MOST_PARTS of them.
PART_PIECES, MOST_PARTS = 8_000, 1_000
# Made-up keys, and as many names, that join every part.
MADE_UP = 4_000
# Passes over all pieces, and steps that a part takes in each at least.
ROUNDS, LEAST_STEPS = 3, 200
LEAST_RECALL = 0.95
# Characters before a piece of a candidate, in it, and after it.
BEFORE, PIECE, AFTER = 16, 48, 8
WIDTH, EMBEDDED, FILTERS = 5, 8, 24


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every pattern finding, in order."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in _WORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def candidates(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, bool]]:
    """``(start, end, reported)`` of every candidate, with those that a pattern reports."""
    for match in _CANDIDATE.finditer(text):
        yield match.start(), match.end(), any(s < match.end() and match.start() < e for s, _, e in spans)


def _piece(text: str, start: int, end: int) -> bytes:
    """The first ``PIECE`` characters of a candidate with their surroundings."""
    stop = min(start + PIECE, end)
    return (text[max(0, start - BEFORE):start].rjust(BEFORE, "\0") + text[start:stop].ljust(PIECE, "\0")
            + text[stop:stop + AFTER].ljust(AFTER, "\0")).encode("ascii", "replace")


def _pieces(text: str, start: int, end: int) -> list[bytes]:
    """The whole candidate in windows of equal length, each with its surroundings."""
    return [_piece(text, min(k, max(start, end - PIECE)), end) for k in range(start, end, PIECE)]


_LETTERS, _DIGITS = string.ascii_lowercase, string.digits
_KEY_ALPHABETS = (
    _LETTERS + _DIGITS, _LETTERS.upper() + _DIGITS, _LETTERS.upper() + "234567", _DIGITS + "abcdef", _DIGITS + "ABCDEF",
    string.ascii_letters + _DIGITS, string.ascii_letters + _DIGITS + "+/", string.ascii_letters + _DIGITS + "-_")


def made_up_key(rng: random.Random) -> str:
    """Random characters of one alphabet, sometimes in groups or with a short prefix."""
    while True:
        key = "".join(rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.choice((rng.randint(8, 20), rng.randint(16, 64)))))
        if rng.random() < 0.1:
            key = "-".join(key[k:k + 5] for k in range(0, len(key), 5))
        elif rng.random() < 0.1:
            key = "".join(rng.choices(_LETTERS, k=rng.randint(2, 4))) + rng.choice("_-") + key
        if _CANDIDATE.fullmatch(key):
            return key


def made_up_name(rng: random.Random) -> str:
    """An identifier, path, date or number as ordinary texts have them."""

    def word() -> str:
        return "".join(rng.choice("bcdfghklmnprstvw") + rng.choice("aeiou") + rng.choice(("", "", "n", "r", "s", "t"))
                       for _ in range(rng.randint(1, 4)))

    while True:
        words = [word() for _ in range(rng.randint(1, 5))]
        if rng.random() < 0.3:
            words.append(str(rng.choice((rng.randint(0, 99), rng.randint(1950, 2050)))))
        name = rng.choice((
            "_".join(words), "-".join(words), "/".join(words), "".join(words), "_".join(words).upper(),
            "".join(w.capitalize() for w in words), words[0] + "".join(w.capitalize() for w in words[1:]),
            f"{rng.randint(1950, 2050)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}T{rng.randint(0, 23):02}",
            "".join(rng.choices(_DIGITS, k=rng.randint(16, 24))), rng.choice("-=_") * rng.randint(16, 60)))
        if _CANDIDATE.fullmatch(name):
            return name


def _made_up_pieces(surroundings: list[bytes], seed: int) -> tuple[list[bytes], list[bytes]]:
    """``MADE_UP`` names and keys, each between the characters around some candidate."""
    rng, sides = random.Random(seed), ([], [])
    for make, side in zip((made_up_name, made_up_key), sides):
        for _ in range(MADE_UP):
            around = rng.choice(surroundings) if surroundings else b" ".ljust(BEFORE + PIECE + AFTER)
            own = make(rng)[:PIECE].encode()
            side.append(around[:BEFORE] + own.ljust(PIECE, b"\0") + around[BEFORE + PIECE:])
    return sides


_WEIGHTS = ("embed", "conv", "bias", "out")


@dataclass
class SecretModel:
    """Character embedding, convolution and output weights, calibration and threshold."""

    embed: np.ndarray
    conv: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 1.1

    def _forward(self, chars: np.ndarray) -> tuple[np.ndarray, ...]:
        windows = np.lib.stride_tricks.sliding_window_view(self.embed[chars], WIDTH, axis=1)
        inputs = windows.swapaxes(2, 3).reshape(*windows.shape[:2], -1)
        active = np.maximum(inputs @ self.conv + self.bias, 0)
        pooled = np.concatenate([active.max(axis=1), active.mean(axis=1), np.ones((len(chars), 1))], axis=1)
        return inputs, active, pooled, pooled @ self.out

    def logits(self, chars: np.ndarray) -> np.ndarray:
        return np.concatenate([self._forward(chars[k:k + 512])[-1] for k in range(0, len(chars), 512)])

    def score(self, pieces: list[bytes]) -> np.ndarray:
        """Calibrated probability that each piece belongs to a secret."""
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * self.logits(_chars(pieces)) + self.scale[1], -30, 30)))


def _new_network() -> SecretModel:
    rng = np.random.default_rng(11)
    return SecretModel(rng.normal(0, 0.3, (128, EMBEDDED)), rng.normal(0, 0.2, (WIDTH * EMBEDDED, FILTERS)),
                       np.zeros(FILTERS), np.zeros(2 * FILTERS + 1))


def _fit_network(model: SecretModel, chars: np.ndarray, labels: np.ndarray, speed: float, seed: int) -> SecretModel:
    """Adam on the logistic loss over every piece, with both classes equally often in every batch."""
    rng, model = np.random.default_rng(seed), replace(model)
    first, second = ({n: np.zeros_like(getattr(model, n)) for n in _WEIGHTS} for _ in range(2))
    sides = [rng.permutation(np.flatnonzero(labels == side)) for side in (0, 1)]
    steps = max(LEAST_STEPS, *(-(-len(side) // 32) for side in sides))
    for step in range(1, steps + 1):
        rows = np.concatenate([side.take(range(32 * step - 32, 32 * step), mode="wrap") for side in sides])
        batch = chars[rows].copy()
        batch[rng.random(len(rows)) < 0.5, :BEFORE] = 0  # the candidate alone must often do
        inputs, active, pooled, logits = model._forward(batch)
        error = (1 / (1 + np.exp(-logits)) - labels[rows]) / len(rows)
        back = error[:, None] * model.out
        flow = np.repeat(back[:, None, FILTERS:2 * FILTERS] / active.shape[1], active.shape[1], axis=1)
        peak = active.argmax(axis=1)
        flow[np.arange(len(rows))[:, None], peak, np.arange(FILTERS)] += back[:, :FILTERS]
        flow *= active > 0
        into = (flow @ model.conv.T).reshape(*flow.shape[:2], WIDTH, EMBEDDED)
        letters = np.zeros((*batch.shape, EMBEDDED))
        for k in range(WIDTH):
            letters[:, k:k + flow.shape[1]] += into[:, :, k]
        embed = np.column_stack([np.bincount(batch.ravel(), part, len(model.embed)) for part in letters.reshape(-1, EMBEDDED).T])
        slopes = {"out": pooled.T @ error, "bias": flow.sum(axis=(0, 1)), "embed": embed,
                  "conv": np.tensordot(inputs, flow, axes=([0, 1], [0, 1]))}
        for name in _WEIGHTS:
            first[name] = 0.9 * first[name] + 0.1 * slopes[name]
            second[name] = 0.999 * second[name] + 0.001 * slopes[name] ** 2
            rate = speed * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            setattr(model, name, getattr(model, name) - rate * first[name] / (np.sqrt(second[name]) + 1e-8))
    return model


def _calibrate(model: SecretModel, chars: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None) -> None:
    """Platt scaling with smoothed targets, then the threshold.  Each row stands for ``counts`` pieces."""
    logits = model._forward(chars)[-1]
    counts = np.ones(len(labels)) if counts is None else counts
    positive, negative = counts[labels == 1].sum(), counts[labels == 0].sum()
    goal = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    weight = np.array([1.0, 0.0])
    rows = np.column_stack([logits, np.ones(len(logits))])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weight, -30, 30)))
        bend = rows.T @ (rows * (counts * chance * (1 - chance))[:, None]) + 1e-3 * np.eye(2)
        weight = weight - np.clip(np.linalg.solve(bend, rows.T @ (counts * (chance - goal))), -1, 1)
    model.scale = (max(float(weight[0]), 1e-3), float(weight[1]))
    scores = 1 / (1 + np.exp(-np.clip(model.scale[0] * logits + model.scale[1], -30, 30)))
    order = np.flatnonzero(labels == 1)[np.argsort(scores[labels == 1])]
    missed = int((1 - LEAST_RECALL) * positive)
    model.threshold = float(scores[order[np.searchsorted(np.cumsum(counts[order]), missed, side="right")]])


def _chars(pieces: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(pieces), dtype=np.uint8).reshape(len(pieces), BEFORE + PIECE + AFTER)


def _candidate_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different findings and other candidates of each batch of texts."""
    for batch in batches:
        found = set()
        for value in batch.column(0):
            text = value.as_py() or ""
            found.update((int(reported), _piece(text, start, end)) for start, end, reported in candidates(text, pattern_spans(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([side for side, _ in found], pa.int32()), pa.array([piece for _, piece in found], pa.binary())],
            names=["secret", "chars"])


def _with_made_up(key: tuple[pa.Scalar, ...], part: pa.Table) -> pa.Table:
    """All pieces of a part and its made-up ones; every fourth is held out."""
    own = [sorted(part.filter(pc.equal(part["secret"], side))["chars"].to_pylist()) for side in (0, 1)]
    sides = [a + b for a, b in zip(own, _made_up_pieces(own[0], key[0].as_py()))]
    n = sum(map(len, sides))
    return pa.table({"part": pa.array([key[0].as_py()] * n, pa.int64()), "place": pa.array(range(n), pa.int64()),
                     "secret": pa.array(np.repeat([0, 1], [len(side) for side in sides]), pa.int32()),
                     "chars": pa.array(sides[0] + sides[1], pa.binary())})


def _training_parts(docs: DataFrame, text: str) -> DataFrame:
    """``part, place, secret, chars``: every different candidate of ``docs``, and the made-up ones."""
    spark = docs.sparkSession
    found = materialize(docs.select(docs[text]).mapInArrow(_candidate_pieces, "secret int, chars binary").distinct(), "candidates")
    parts = min(MOST_PARTS, found.count() // PART_PIECES + 1)
    dealt = found.select(F.pmod(F.xxhash64("chars"), F.lit(parts)).alias("part"), "secret", "chars")
    # A row without a piece gives every part its made-up ones, also in a table without candidates.
    every = dealt.union(spark.range(parts).selectExpr("id", "CAST(NULL AS int)", "CAST(NULL AS binary)"))
    return materialize(every.groupBy("part").applyInArrow(_with_made_up, "part long, place long, secret int, chars binary"), "training-parts")


def _learner(start: SecretModel, turn: int) -> Callable[[tuple[pa.Scalar, ...], pa.Table], pa.Table]:
    """The weights that each part reaches from those of ``start``; later rounds take smaller steps."""

    def learn(key: tuple[pa.Scalar, ...], part: pa.Table) -> pa.Table:
        number, part = key[0].as_py(), part.sort_by("place")
        fitted = _fit_network(start, _chars(part["chars"].to_pylist()), part["secret"].to_numpy(), 0.01 / 2 ** turn, ROUNDS * number + turn)
        return pa.table({"part": [number], **{name: [getattr(fitted, name).ravel()] for name in _WEIGHTS}})

    return learn


def train_secret_model(docs: DataFrame, text: str = "text") -> SecretModel:
    """Learn from all findings and all other candidates in ``docs``, and from made-up ones."""
    parts, model = _training_parts(docs, text), _new_network()
    for turn in range(ROUNDS):
        fitted = parts.where("place % 4 <> 0").groupBy("part").applyInArrow(
            _learner(model, turn), "part long, " + ", ".join(f"{name} array<double>" for name in _WEIGHTS)).collect()
        fitted.sort(key=lambda row: row["part"])
        model = SecretModel(*[np.mean([row[name] for row in fitted], axis=0).reshape(getattr(model, name).shape) for name in _WEIGHTS])

    def rate(part: pa.Table) -> pa.Table:
        part = part.sort_by("place")
        return part.select(["secret", "chars"]).append_column("logit", pa.array(model.logits(_chars(part["chars"].to_pylist()))))

    # Pieces of nearly the same logit are counted together; the one with the lowest stands for them.
    rated = parts.where("place % 4 = 0").groupBy("part").applyInArrow(rate, "secret int, chars binary, logit double")
    held_out = rated.groupBy("secret", F.round("logit", 2).alias("near")).agg(
        F.count("*").alias("n"), F.min(F.struct("logit", "chars"))["chars"].alias("chars")).collect()
    held_out.sort(key=lambda row: (row["secret"], row["near"]))
    _calibrate(model, _chars([bytes(row["chars"]) for row in held_out]), np.array([row["secret"] for row in held_out]),
               np.array([row["n"] for row in held_out]))
    return model


def secret_spans(spark: SparkSession, text: str | Column, model: SecretModel | None) -> Column:
    """``array<struct<kind string, start int, end int, score double>>`` per text.

    Pattern findings have score 1."""
    shared = spark.sparkContext.broadcast(model)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, score: double>>")
    def scan(texts: pa.Array) -> pa.Array:
        model, rows, open_, pieces = shared.value, [], [], []
        for value in texts:
            text = value.as_py() or ""
            spans = pattern_spans(text)
            rows.append([(start, kind, end, 1.0) for start, kind, end in spans])
            if model is not None:
                for start, end, reported in candidates(text, spans):
                    if not reported:
                        own = _pieces(text, start, end)
                        open_.append((len(rows) - 1, start, end, len(pieces)))
                        pieces += own
        if pieces:
            best = np.maximum.reduceat(model.score(pieces), [first for *_, first in open_])
            for (row, start, end, _), score in zip(open_, best):
                if score >= model.threshold:
                    rows[row].append((start, 3, end, float(score)))
        return pa.array([[{"kind": KINDS[kind], "start": start, "end": end, "score": score}
                          for start, kind, end, score in sorted(row)] for row in rows], pa.list_(span))

    return scan(F.col(text) if isinstance(text, str) else text)
