"""Score whole documents with attention over their passages.

Labels say whether a document is good, not which part makes it so.  Every passage
of a document is encoded, a gated attention learned from document labels weighs
the passages, and the weighted sum of their codes is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.llm.text import steps, words

#: Words in a passage; the last of a document may have fewer.
PASSAGE_WORDS = 64
#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 6_000
#: The longest of them, in characters, so that the driver gets a bounded amount.
TRAINING_LENGTH = 50_000

# A passage is described by its share of each kind of byte: every ASCII sign but
# letters and digits is a kind of its own.
_KINDS = np.zeros(256, np.int64)
_SIGNS = [c for c in range(32, 127) if not chr(c).isalnum()]
_KINDS[_SIGNS] = np.arange(len(_SIGNS)) + 1
_KINDS[ord("0") : ord("9") + 1] = len(_SIGNS) + 1
_KINDS[ord("A") : ord("Z") + 1] = len(_SIGNS) + 2
_KINDS[ord("a") : ord("z") + 1] = len(_SIGNS) + 3
_KINDS[10] = len(_SIGNS) + 4
_KINDS[128:] = len(_SIGNS) + 5
_N_KINDS = len(_SIGNS) + 6
N_FEATURES = _N_KINDS + 5


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(features of each passage, first passage of each text and the end).

    A text without words has one passage of zeros.
    """
    w = words(texts)
    n_words, n_texts = np.diff(w.first), len(texts)
    counts = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(counts)])
    out = np.zeros((first[-1], N_FEATURES), np.float32)
    if not len(w.start):
        return out, first
    own = first[w.doc] + (np.arange(len(w.doc)) - w.first[w.doc]) // PASSAGE_WORDS
    heads = np.concatenate([[0], np.flatnonzero(np.diff(own)) + 1])
    number = own[heads]
    # A passage's bytes run to the start of the next one's first word.
    spans = np.diff(np.concatenate([[0], w.start[heads[1:]], [len(w.data)]]))
    kind = np.repeat(number * _N_KINDS, spans) + _KINDS[w.data]
    shares = np.bincount(kind, minlength=first[-1] * _N_KINDS).reshape(-1, _N_KINDS)
    size = np.maximum(shares.sum(1), 1)
    out[:, :_N_KINDS] = np.sqrt(shares / size[:, None])
    n = np.bincount(own, minlength=first[-1])
    hashes = w.hashes()
    order = np.lexsort((hashes, own))
    repeated = (np.diff(hashes[order]) == 0) & (np.diff(own[order]) == 0)
    length = (w.end - w.start).astype(float)
    out[:, _N_KINDS] = np.bincount(own, length, first[-1]) / np.maximum(n, 1) / 10
    out[:, _N_KINDS + 1] = np.bincount(own[order][1:][repeated], minlength=first[-1]) / np.maximum(n, 1)
    same = (hashes[1:] == hashes[:-1]) & (own[1:] == own[:-1])
    out[:, _N_KINDS + 2] = np.bincount(own[1:][same], minlength=first[-1]) / np.maximum(n, 1)
    out[:, _N_KINDS + 3] = n / PASSAGE_WORDS
    out[:, _N_KINDS + 4] = np.log1p(np.repeat(n_words, counts)) / 10
    return out, first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Encoder ``W``, attention ``V``, ``U``, ``a`` and the scoring weights ``c``."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        p = self.weights
        start, n = first[:-1], np.diff(first)
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ p["W"] + p["b"])
        t, g = np.tanh(h @ p["V"]), _sigmoid(h @ p["U"])
        e = (t * g) @ p["a"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, start), n))
        weight = e / np.repeat(np.add.reduceat(e, start), n)
        z = np.add.reduceat(weight[:, None] * h, start)
        return {"x": x, "h": h, "t": t, "g": g, "weight": weight, "z": z, "score": _sigmoid(z @ p["c"] + p["d"])}

    def score(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The probability that each text is good."""
        return self._forward(x, first)["score"] if len(first) > 1 else np.zeros(0)

    def _gradient(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p, f, n = self.weights, self._forward(x, first), np.diff(first)
        ds = (f["score"] - labels) / len(labels)
        dz = np.repeat(ds[:, None] * p["c"], n, 0)
        dh = f["weight"][:, None] * dz
        dweight = (f["h"] * dz).sum(1)
        de = f["weight"] * (dweight - np.repeat(np.add.reduceat(f["weight"] * dweight, first[:-1]), n))
        dgate = de[:, None] * p["a"]
        dt, dg = dgate * f["g"] * (1 - f["t"] ** 2), dgate * f["t"] * f["g"] * (1 - f["g"])
        dh = (dh + dt @ p["V"].T + dg @ p["U"].T) * (1 - f["h"] ** 2)
        return {"W": f["x"].T @ dh, "b": dh.sum(0), "V": f["h"].T @ dt, "U": f["h"].T @ dg, "a": (f["t"] * f["g"]).T @ de, "c": f["z"].T @ ds, "d": ds.sum(keepdims=True)}


def fit(x: np.ndarray, first: np.ndarray, labels: np.ndarray, codes: int = 24, epochs: int = 30, batch: int = 128, rate: float = 0.01, decay: float = 1e-3) -> AttentionModel:
    """Fit by Adam on documents in random order; the same rows give the same model."""
    random = np.random.default_rng(7)
    normal = lambda *size: random.normal(0, size[0] ** -0.5, size)
    weights = {"W": normal(x.shape[1], codes), "b": np.zeros(codes), "V": normal(codes, codes), "U": normal(codes, codes), "a": normal(codes), "c": normal(codes), "d": np.zeros(1)}
    model = AttentionModel(x.mean(0), np.maximum(x.std(0), 0.01), weights)
    mean, square, step = {k: np.zeros_like(v) for k, v in weights.items()}, {k: np.zeros_like(v) for k, v in weights.items()}, 0
    counts = np.diff(first)
    for epoch in range(epochs):
        order = random.permutation(len(labels))
        pace = rate * (1 - epoch / epochs)
        for at in range(0, len(order), batch):
            docs = order[at : at + batch]
            own = np.concatenate([[0], np.cumsum(counts[docs])])
            rows = np.repeat(first[docs] - own[:-1], counts[docs]) + np.arange(own[-1])
            step += 1
            for k, g in model._gradient(x[rows], own, labels[docs]).items():
                g = g + decay * weights[k] * (k != "d")
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                weights[k] -= pace * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return model


def fit_on(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AttentionModel | None:
    """Fit on at most ``rows`` documents, drawn by a hash of their id.

    ``labels`` has ``doc_id`` and ``good`` (0 or 1); rows with a null are left
    out.  None without any labelled document.
    """
    drawn = labels.where("doc_id is not null and good is not null").groupBy("doc_id").agg(F.max("good").cast("double").alias("good"))
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    chosen = docs.select("doc_id", "text").where(f"length(text) <= {TRAINING_LENGTH}").join(F.broadcast(drawn), "doc_id").select("doc_id", "good", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            x, first = passages(batch["text"])
            data = [x[a:b].tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["good"], pa.array(data, pa.binary())], names=["doc_id", "good", "passages"])

    kind = chosen.schema["doc_id"].dataType.simpleString()
    got = sorted(chosen.mapInArrow(encode, f"doc_id {kind}, good double, passages binary").collect(), key=lambda r: (r["doc_id"], bytes(r["passages"])))
    if not got:
        return None
    x = [np.frombuffer(r["passages"], np.float32).reshape(-1, N_FEATURES) for r in got]
    return fit(np.concatenate(x).astype(float), np.concatenate([[0], np.cumsum([len(p) for p in x])]), np.array([r["good"] for r in got]))


def score_documents(docs: DataFrame, model: AttentionModel | None, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the probability, from its whole text alone, that each is good.

    Null and empty texts get a score too; without a model every score is 0.5.
    Every row stays; a column named ``into`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != into]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, text):
            scores = sent.value.score(*passages(batch.column(text))) if sent.value else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*kept, into])

    return rows.mapInArrow(score, rows.withColumn(into, F.lit(0.0)).schema)
