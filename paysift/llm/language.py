"""Language identification from averaged subword embeddings.

Every run of three or four bytes within a text is hashed to a row of an
embedding table; a text is the average of its rows, and a linear softmax over
that average gives the language.  Embeddings and weights are trained together
by stochastic gradient descent on a bounded sample of labelled documents.
Rejection is calibrated on a part of the sample that training never sees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.scratch import keyed
from paysift.llm.words import LOWER, raw, slices

BUCKETS = 1 << 15
UNKNOWN = "und"
#: Texts with fewer subwords say too little to be rejected.
LEAST_SUBWORDS = 100
#: Part of the rightly labelled calibration texts that may be less confident than what rejection starts from.
LOW_QUANTILE = 0.01

#: Bytes that separate subwords: ASCII characters other than letters become one symbol.
_FOLD = LOWER.copy()
_FOLD[[c for c in range(128) if not chr(c).isalpha()]] = 32


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all runs of three and of four bytes, row by row, and a
    mask of those that lie within one text.  Runs of symbols don't count."""
    data, cuts = raw(texts)
    b = np.concatenate([_FOLD[data], np.full(3, 32, np.uint8)]).astype(np.uint32)
    three = b[:-3] * np.uint32(0x01000193) + b[1:-2] * np.uint32(0x85EBCA6B) + b[2:-1] * np.uint32(0xC2B2AE35)
    four = three * np.uint32(0x9E3779B1) + b[3:] * np.uint32(0x27D4EB2F)
    codes = np.stack([three ^ (three >> np.uint32(15)), four ^ (four >> np.uint32(13))]) % np.uint32(BUCKETS)
    inside = np.stack([(b[:-3] != 32) | (b[1:-2] != 32)] * 2)
    ends = cuts[1:][np.diff(cuts) > 0]
    for back in (1, 2, 3):
        at = ends - back
        at = at[at >= 0]
        if back < 3:
            inside[0, at] = False
        inside[1, at] = False
    return codes, inside


@dataclass
class LanguageModel:
    """``scores``: the softmax's weight of every bucket's embedding, by
    language; ``scale`` calibrates confidence; texts less confident than
    ``floor`` are rejected."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    scale: float
    floor: float

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each language, one row per text, and the number of
        subwords it rests on."""
        _, cuts = raw(texts)
        codes, inside = subwords(texts)
        total, n = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        full = np.flatnonzero(np.diff(cuts) > 0)
        if len(full):
            for row, mask in zip(codes, inside, strict=True):
                n[full] += np.add.reduceat(mask.astype(np.int64), cuts[full])
                for k in range(len(self.languages)):
                    total[full, k] += np.add.reduceat(self.scores[k][row] * mask, cuts[full])
        return softmax(self.scale * (total / np.maximum(n, 1)[:, None] + self.bias)), n


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _features(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """Distinct buckets of each document, at most BUCKETS, with their shares;
    two bytes each, as one task holds the sample."""
    def bag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                codes, inside = subwords(batch.column(1).slice(i, 1))
                at, n = np.unique(codes[:, :inside.shape[1]][inside], return_counts=True)
                if len(at):
                    yield pa.record_batch([batch.column(0).slice(i, 1), pa.array([at.astype(np.uint16).tobytes()]),
                                           pa.array([(n / n.max()).astype(np.float16).tobytes()]), batch.column(2).slice(i, 1),
                                           pa.array([int(n.sum())])], ["lang", "at", "share", "draw", "subwords"])

    return (docs.select(F.col(lang).alias("lang"), F.col(text).cast("binary").alias("text"), "draw")
            .mapInArrow(bag, "lang string, at binary, share binary, draw long, subwords long"))


def _fit(sample: pa.Table, languages: list[str], dims: int, epochs: int, rate: float, seed: int) -> LanguageModel:
    """Train on four fifths of the sample and calibrate on the rest."""
    rng = np.random.default_rng(seed)
    order = np.argsort(sample["draw"].to_numpy(), kind="stable")[rng.permutation(sample.num_rows)]
    y = np.array([languages.index(x) for x in sample["lang"].to_pylist()])
    at = [np.frombuffer(x.as_buffer(), np.uint16) for x in sample["at"]]
    parts = [np.frombuffer(x.as_buffer(), np.float16) for x in sample["share"]]
    held, fitted = order[: len(order) // 5], order[len(order) // 5:]

    def share(i: int) -> np.ndarray:
        part = parts[i].astype(np.float32)
        return part / part.sum()

    table = rng.normal(0, 0.1, (BUCKETS, dims)).astype(np.float32)
    weights, bias = rng.normal(0, 0.1, (dims, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for i in rng.permutation(fitted):
            own = share(i)
            mean = own @ table[at[i]]
            slope = softmax(mean @ weights + bias)
            slope[y[i]] -= 1
            table[at[i]] -= step * 20 * own[:, None] * (weights @ slope)
            weights -= step * 0.1 * np.outer(mean, slope)
            bias -= step * 0.01 * slope
    scores = np.ascontiguousarray((table @ weights).T)
    held = held if len(held) else fitted
    logits = np.array([scores[:, at[i]] @ share(i) for i in held]) + bias
    loss = {s: -np.log(np.maximum(softmax(s * logits)[np.arange(len(held)), y[held]], 1e-9)).mean()
            for s in (0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0)}
    scale = min(loss, key=loss.get)
    telling = (sample["subwords"].to_numpy()[held] >= LEAST_SUBWORDS) & (logits.argmax(axis=1) == y[held])
    sure = softmax(scale * logits[telling]).max(axis=1) if telling.any() else np.zeros(1)
    return LanguageModel(languages, scores, bias, scale, float(np.quantile(sure, LOW_QUANTILE) * 0.9))


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", per_language: int = 1000,
          most_documents: int = 50_000, dims: int = 16, epochs: int = 8, rate: float = 2.0, seed: int = 5) -> LanguageModel:
    """Fit on about ``per_language`` documents of each language, drawn by a hash
    of their keys.  Every language is learned; where there are so many that this
    makes more than ``most_documents``, each gives fewer.  Rows without text or
    language aren't used; if no text has a letter, the model knows no language.
    Reruns give the same model.

    So one task holds the sample, and only the model comes back."""
    labelled = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = labelled.groupBy(lang).count().collect()
    if not sizes:
        return _untrained()
    languages = sorted(r[lang] for r in sizes)
    per_language = min(per_language, max(1, most_documents // len(languages)))
    shares = F.create_map(*[F.lit(x) for r in sizes for x in (r[lang], min(1.0, per_language / r["count"]))])
    drawn = labelled.withColumn("draw", F.xxhash64(F.lit(seed), F.col(key)))
    sample = drawn.where(F.pmod("draw", F.lit(1 << 20)) / (1 << 20) < shares[F.col(lang)])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        if rows:
            model = _fit(pa.Table.from_batches(rows), languages, dims, epochs, rate, seed)
            yield pa.record_batch([pa.array([model.scores.tobytes()]), pa.array([model.bias.tobytes()]),
                                   pa.array([model.scale]), pa.array([model.floor])], ["scores", "bias", "scale", "floor"])

    fitted = (_features(sample, text, lang).limit(2 * per_language * len(sizes)).coalesce(1)
              .mapInArrow(fit, "scores binary, bias binary, scale double, floor double").collect())
    if not fitted:
        return _untrained()
    scores = np.frombuffer(fitted[0]["scores"], np.float32).reshape(len(languages), BUCKETS)
    return LanguageModel(languages, scores, np.frombuffer(fitted[0]["bias"], np.float32), fitted[0]["scale"], fitted[0]["floor"])


def _untrained() -> LanguageModel:
    return LanguageModel([UNKNOWN], np.zeros((1, BUCKETS), np.float32), np.zeros(1), 1.0, 0.0)


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text",
             least_subwords: int = LEAST_SUBWORDS) -> DataFrame:
    """One row per document: key, ``lang_pred``, ``score`` (its probability)
    and ``rejected``.

    Null texts and texts without a letter are ``und`` with score 0 and are
    rejected.  Others get the likeliest language.  They are rejected if it is
    less likely, by a tenth, than for 99 % of the calibration texts of
    LEAST_SUBWORDS and more whose language was found; texts with
    fewer than ``least_subwords`` say too little for that and are never
    rejected.  Only the text is looked at."""
    names = np.array(model.languages, dtype=object)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds, n = map(np.concatenate, zip((np.zeros((0, len(names))), np.zeros(0)),
                                              *map(model.predict, slices(batch.column(1))), strict=True))
            letters = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            best = odds.max(axis=1)
            yield pa.record_batch([batch.column(0), pa.array(np.where(letters, names[odds.argmax(axis=1)], UNKNOWN), pa.string()),
                                   pa.array(np.where(letters, best, 0.0)), pa.array(~letters | ((best < model.floor) & (n >= least_subwords)))],
                                  [key, "lang_pred", "score", "rejected"])

    return (docs.select(key, F.col(text).cast("binary").alias("_text"),
                        F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("_letter"))
            .mapInArrow(label, keyed(docs, key, "lang_pred string, score double, rejected boolean")))
