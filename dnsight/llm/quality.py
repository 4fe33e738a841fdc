"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label. Every passage is
encoded from its characters, a gated attention network learns from the
document labels which passages matter, and the attention-weighted mean of the
encodings is scored. Whole texts are read, block by block, so memory doesn't
depend on a text's length. (Ilse, Tomczak and Welling, "Attention-based Deep
Multiple Instance Learning", 2018.)
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsight.llm.batches import map_rows

#: Labelled documents that a model is fitted on; more don't change its accuracy.
SAMPLE_DOCUMENTS = 6_000
#: Passages of each that the model learns from: 130 MB in all at the most.
LEARNED_PASSAGES = 32
#: Scores from here on predict good quality.
THRESHOLD = 0.3

PASSAGE_BYTES = 1_000
BLOCK_PASSAGES = 256
PAIR_CELLS = 256
ENCODED = 24
GATED = 12
EPOCHS = 40
BATCH = 64
RATE = 0.01

#: Bytes by kind: a-z, A-Z, digits, white space, end marks, other ASCII marks one by one, non-ASCII.
_KINDS = np.zeros(256, np.intp)
for _at, _group in enumerate((range(97, 123), range(65, 91), range(48, 58), b" ", b"\t\n\r\v\f", b".", b",", b"!?", b"'\"-")):
    _KINDS[list(_group)] = _at
_KINDS[128:] = 9
_MARKS = [b for b in range(33, 127) if _KINDS[b] == 0 and not 97 <= b <= 122]
_KINDS[_MARKS] = 10 + np.arange(len(_MARKS))
_KINDS[:32][_KINDS[:32] == 0] = 10 + len(_MARKS)
KINDS = 11 + len(_MARKS)
RUN_CELLS = 4_096
FEATURES = KINDS * 2 + PAIR_CELLS + 1


def passage_features(text: str | None) -> Iterator[np.ndarray]:
    """The features of a text's passages, in blocks of up to ``BLOCK_PASSAGES`` rows.

    A passage is a run of a thousand bytes. Its features are the square roots of
    the shares of character kinds, of kinds that follow another kind, and of
    hashed byte pairs. A null or empty text has one passage without characters.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    step = PASSAGE_BYTES * BLOCK_PASSAGES
    for at in range(0, max(len(data), 1), step):
        block = data[at : at + step]
        count = max(1, round(len(block) / PASSAGE_BYTES))
        passage = np.minimum(np.arange(len(block)) // PASSAGE_BYTES, count - 1)
        kinds = _KINDS[block]
        pairs = (block[:-1].astype(np.intp) * 131 + block[1:] * 31) % PAIR_CELLS
        runs = (pairs[:-2] * 67 + pairs[2:]) % RUN_CELLS
        changed = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
        parts = (
            np.bincount(passage * KINDS + kinds, minlength=count * KINDS).reshape(count, KINDS),
            np.bincount(passage[changed] * KINDS + kinds[changed], minlength=count * KINDS).reshape(count, KINDS),
            np.bincount(passage[1:] * PAIR_CELLS + pairs, minlength=count * PAIR_CELLS).reshape(count, PAIR_CELLS),
            (np.bincount(passage[3:] * RUN_CELLS + runs, minlength=count * RUN_CELLS) > 0).reshape(count, RUN_CELLS).sum(axis=1, keepdims=True),
        )
        total = np.maximum(parts[0].sum(axis=1, keepdims=True), 1)
        yield np.sqrt(np.concatenate(parts, axis=1) / total).astype(np.float32)


def learned_features(text: str | None, most: int) -> np.ndarray:
    """The features of up to ``most`` passages, evenly spread over the whole text."""
    held, step, count = np.empty((0, FEATURES), np.float32), 1, 0
    for block in passage_features(text):
        held = np.concatenate([held, block[-count % step :: step]])
        count += len(block)
        while len(held) > most:
            held, step = held[::2], 2 * step
    return held


@dataclass
class QualityModel:
    """Weights of the encoder, the gated attention and the score."""

    weights: dict[str, np.ndarray]

    def score(self, text: str | None) -> float:
        """The probability of good quality, from 0 to 1."""
        w = self.weights
        top, total, mean = -np.inf, 0.0, np.zeros(ENCODED)
        for features in passage_features(text):
            encoded = np.tanh(features @ w["encode"] + w["encode_0"])
            gate = (np.tanh(encoded @ w["look"]) * _sigmoid(encoded @ w["gate"])) @ w["attend"]
            # The softmax over all passages is kept as a running sum relative to the largest so far.
            high = max(top, float(gate.max()))
            share = np.exp(gate - high)
            shrink = np.exp(top - high)
            total, mean = total * shrink + share.sum(), mean * shrink + share @ encoded
            top = high
        return float(_sigmoid(mean / total @ w["score"] + w["score_0"][0]))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(bags: list[np.ndarray], labels: list[int], seed: int = 3) -> QualityModel:
    """A model fitted by gradient descent (Adam) on passages grouped by document.

    With no documents, or one label only, the model still scores: at that label's share.
    """
    rng = np.random.default_rng(seed)
    w = {
        "encode": rng.normal(0, 1 / np.sqrt(8), (FEATURES, ENCODED)), "encode_0": np.zeros(ENCODED),
        "look": rng.normal(0, 0.3, (ENCODED, GATED)), "gate": rng.normal(0, 0.3, (ENCODED, GATED)), "attend": rng.normal(0, 0.3, GATED),
        "score": rng.normal(0, 0.3, ENCODED), "score_0": np.zeros(1),
    }
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    target, step = np.array(labels, float), 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(bags))
        for at in range(0, len(bags), BATCH):
            chosen = order[at : at + BATCH]
            slopes = _slopes(w, [bags[i] for i in chosen], target[chosen])
            step += 1
            rate = RATE * (1 - epoch / EPOCHS)
            for k, slope in slopes.items():
                slope = slope + 1e-4 * w[k]
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.001 * (slope**2 - second[k])
                w[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return QualityModel({k: v.astype(np.float32) for k, v in w.items()})


def _slopes(w: dict, bags: list[np.ndarray], target: np.ndarray) -> dict:
    """The gradient of the mean log loss over a few documents."""
    sizes = np.array([len(b) for b in bags])
    starts, bag = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(bags)), sizes)
    x = np.concatenate(bags).astype(np.float64)
    encoded = np.tanh(x @ w["encode"] + w["encode_0"])
    look, gate = np.tanh(encoded @ w["look"]), _sigmoid(encoded @ w["gate"])
    raw = (look * gate) @ w["attend"]
    share = np.exp(raw - np.maximum.reduceat(raw, starts)[bag])
    share /= np.add.reduceat(share, starts)[bag]
    mean = np.add.reduceat(share[:, None] * encoded, starts)
    error = (_sigmoid(mean @ w["score"] + w["score_0"]) - target) / len(bags)

    to_mean = error[:, None] * w["score"]
    to_share = (encoded * to_mean[bag]).sum(axis=1)
    to_raw = share * (to_share - np.add.reduceat(share * to_share, starts)[bag])
    to_look = to_raw[:, None] * w["attend"] * gate * (1 - look**2)
    to_gate = to_raw[:, None] * w["attend"] * look * gate * (1 - gate)
    to_encoded = share[:, None] * to_mean[bag] + to_look @ w["look"].T + to_gate @ w["gate"].T
    to_encoded *= 1 - encoded**2
    return {
        "encode": x.T @ to_encoded, "encode_0": to_encoded.sum(axis=0),
        "look": encoded.T @ to_look, "gate": encoded.T @ to_gate, "attend": (look * gate).T @ to_raw,
        "score": mean.T @ error, "score_0": np.array([error.sum()]),
    }


def held_out(doc_id: Column) -> Column:
    """The fifth of documents, by a checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """A model of ``labels.quality``, fitted on up to ``sample`` labelled documents outside the held-out fifth.

    The sample is drawn by a hash of the id over all labels; rows without an
    id or a label of 0 or 1 are left out. Only texts are learned from, and of
    each up to ``LEARNED_PASSAGES`` passages, so what is gathered is bounded
    however long texts are. Scoring reads every passage.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )

    def encode(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, quality, text in rows:
            features = learned_features(text, LEARNED_PASSAGES)
            yield doc_id, quality, len(features), features.astype(np.float16).tobytes()

    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")
    rows = map_rows(texts, encode, "doc_id long, quality int, passages int, features binary").collect()
    rows.sort(key=lambda r: (r.doc_id, r.features))
    bags = [np.frombuffer(r.features, np.float16).reshape(r.passages, FEATURES) for r in rows]
    return fit(bags, [r.quality for r in rows])


def score_quality(documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, score, predicted`` for every row: 1 where the score reaches ``threshold``.

    Null and empty texts are scored too. Columns other than id and text are never read.
    """

    def score(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            value = model.score(text)
            yield doc_id, value, int(value >= threshold)

    return map_rows(documents.select("doc_id", "text"), score, "doc_id long, score double, predicted int")


def with_good_quality(documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` without the rows that the model rejects, all columns unchanged."""
    score = F.udf(model.score, "double", useArrow=True)
    return documents.where(score("text") >= threshold)
