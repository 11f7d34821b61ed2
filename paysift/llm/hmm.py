"""Scoring texts with a hidden Markov language model.

The model emits a class for every word and then the word given its class.
Frequent words are classes of their own; the rest are classed by their last
letters, and a word's share of its class comes from counts over the whole
corpus.  Hidden states, their transitions and what classes they emit are
trained by Baum-Welch: every task returns expected counts over its part of the
corpus, Spark sums them, and the sums are the next parameters.

A text is a walk that begins and ends in the boundary state, the only one that
emits the end token, so a text's probability includes its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.scratch import Scratch, keyed
from paysift.llm.words import Words, lists, slices

#: Words that are classes of their own, and classes for the endings of others.
OWN_CLASSES = 1024
ENDINGS = 512
N_CLASSES = 1 + OWN_CLASSES + ENDINGS
#: Most frequent words whose counts every task holds; other counts are joined.
FREQUENT = 1 << 18


@dataclass
class Counts:
    """Word counts of the training texts.  ``words`` (sorted hashes), ``n``
    and ``classes`` cover the most frequent words; ``ending_norms`` has, for
    each class of endings, the logarithm its words' shares are divided by."""

    words: np.ndarray
    n: np.ndarray
    classes: np.ndarray
    ending_norms: np.ndarray
    texts: int
    tokens: int
    distinct: int

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each word's count, -1 if it isn't among the frequent, and class."""
        classes = 1 + OWN_CLASSES + words.tails() % ENDINGS
        if not len(self.words) or not len(words):
            return np.full(len(words), -1), classes
        at = np.minimum(np.searchsorted(self.words, words.hashes), len(self.words) - 1)
        hit = self.words[at] == words.hashes
        return np.where(hit, self.n[at], -1), np.where(hit, self.classes[at], classes)


@dataclass
class Model:
    """``move[i, j]``: from state i to j; ``emit[c, j]``: class c in state j.
    State 0 is the boundary and class 0 the end token."""

    move: np.ndarray
    emit: np.ndarray


def expected_counts(stream: np.ndarray, model: Model, length: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Expected moves and emissions along a stream of classes, by scaled
    forward and backward recursions over blocks of ``length`` tokens."""
    states = len(model.move)
    moves, emits = np.zeros((states, states)), np.zeros(model.emit.shape)
    whole = len(stream) // length * length
    for block in (stream[:whole].reshape(-1, length), stream[whole:].reshape(1, -1)):
        if not block.size:
            continue
        seen = np.ascontiguousarray(block.T)
        odds = model.emit[seen]
        forward = np.empty_like(odds)
        forward[0] = odds[0] / odds[0].sum(axis=1, keepdims=True)
        for t in range(1, len(seen)):
            np.multiply(forward[t - 1] @ model.move, odds[t], out=forward[t])
            forward[t] /= forward[t].sum(axis=1, keepdims=True)
        back = np.ones_like(forward[0])
        for t in range(len(seen) - 1, -1, -1):
            here = forward[t] * back
            here /= here.sum(axis=1, keepdims=True)
            if t:
                onward = odds[t] * back
                reach = ((forward[t - 1] @ model.move) * onward).sum(axis=1, keepdims=True)
                moves += (forward[t - 1] / reach).T @ onward
                back = onward @ model.move.T
                back /= back.sum(axis=1, keepdims=True)
            forward[t] = here
        for k in range(states):
            emits[:, k] += np.bincount(seen.ravel(), weights=forward[:, :, k].ravel(), minlength=len(emits))
    return moves * model.move, emits


def log10_likelihood(classes: np.ndarray, cuts: np.ndarray, model: Model) -> np.ndarray:
    """Exact log10 probability of each text's classes and its end, by the
    scaled forward recursion over the whole text, all texts side by side."""
    sizes = np.diff(cuts)
    order = np.argsort(-sizes, kind="stable")
    begins, state = cuts[:-1][order], np.zeros((len(sizes), len(model.move)))
    state[:, 0] = 1
    logs = np.zeros(len(sizes))
    live = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(sizes.max(initial=0)), side="right")
    for t, m in enumerate(live.tolist()):
        step = (state[:m] @ model.move) * model.emit[classes[begins[:m] + t]]
        scale = step.sum(axis=1)
        logs[:m] += np.log10(scale)
        np.divide(step, scale[:, None], out=state[:m])
    logs += np.log10(state @ model.move[:, 0] * model.emit[0, 0])
    out = np.empty(len(sizes))
    out[order] = logs
    return out


def count_words(texts: DataFrame, scratch: Scratch) -> tuple[Counts, DataFrame]:
    """Counts of all words of a column of binary texts: the part every task
    gets, and the whole table (``word``, ``n``)."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(w.hashes, w.tails()) for w in map(Words, slices(batch.column(0)))]
            hashes, tails = (np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, np.int64) for k in (0, 1))
            found, first, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.record_batch([pa.array(found.astype(np.uint64).view(np.int64)), pa.array((tails[first] % ENDINGS).astype(np.int32)),
                                   pa.array(n.astype(np.int64))], ["word", "ending", "n"])

    table = scratch.save(texts.mapInArrow(tally, "word long, ending int, n long").groupBy("word")
                         .agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "counts")
    n_texts = texts.count()
    endings = np.zeros((2, ENDINGS))
    for r in table.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect():
        endings[:, r["ending"]] = r["n"], r["v"]
    tokens, distinct = int(endings[0].sum()) + n_texts, int(endings[1].sum()) + (n_texts > 0)
    top = table.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    words, ending, n = (top[c].to_numpy() for c in ("word", "ending", "n"))
    by_count = np.lexsort((words, -n))
    own = by_count[:OWN_CLASSES]
    classes = 1 + OWN_CLASSES + ending.astype(np.int64)
    classes[own] = 1 + np.arange(len(own))
    np.subtract.at(endings[0], ending[own], n[own])
    np.subtract.at(endings[1], ending[own], 1)
    order = np.argsort(words.view(np.uint64))
    return Counts(words.view(np.uint64)[order], n[order], classes[order],
                  np.log10(endings[0] + 0.5 * (endings[1] + 1)), n_texts, tokens, distinct), table


def train(texts: DataFrame, counts: Counts, scratch: Scratch, states: int = 6, rounds: int = 4, seed: int = 3) -> Model:
    """Baum-Welch over all of a column of binary texts."""
    def classed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                words = Words(part)
                with_ends = np.insert(counts.look_up(words)[1], words.cuts[1:], 0)
                yield pa.record_batch([pa.array([with_ends.astype(np.int16).tobytes()])], ["stream"])

    streams = scratch.save(texts.mapInArrow(classed, "stream binary"), "streams")
    rng = np.random.default_rng(seed)
    move = rng.uniform(0.5, 1.5, (states + 1, states + 1)) + states * np.eye(states + 1)
    emit = rng.uniform(0.5, 1.5, (N_CLASSES, states + 1))
    model = _normal(move, emit)
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], model=replace(model, move=model.move.astype(np.float32),
                                                                   emit=model.emit.astype(np.float32))) -> Iterator[pa.RecordBatch]:
            total = np.zeros(model.move.size + model.emit.size)
            for batch in batches:
                for stream in batch.column(0):
                    moves, emits = expected_counts(np.frombuffer(stream.as_py(), np.int16), model)
                    total += np.concatenate([moves.ravel(), emits.ravel()])
            at = np.flatnonzero(total)
            yield pa.record_batch([pa.array(at.astype(np.int32)), pa.array(total[at])], ["at", "n"])

        sums = np.zeros(move.size + emit.size)
        summed = streams.mapInArrow(expect, "at int, n double").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
        sums[summed["at"].to_numpy()] = summed["n"].to_numpy()
        model = _normal(sums[:move.size].reshape(move.shape), sums[move.size:].reshape(emit.shape))
    scratch.drop("streams")
    return model


def _normal(move: np.ndarray, emit: np.ndarray) -> Model:
    """Counts as probabilities, lightly smoothed; only the boundary emits the
    end token, and nothing else."""
    emit = emit + 0.01
    emit[0], emit[1:, 0] = 0, 0
    emit[0, 0] = 1
    move = move + 0.01
    return Model(move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def score_texts(docs: DataFrame, learn: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, ``n_tokens``, ``n_known`` (tokens seen
    in ``learn``), ``train_tokens``, ``base_score`` (smoothed unigram) and
    ``score`` (this model), both log10 probabilities of the whole text.

    Null texts count as empty: one token, their end.  With nothing to learn
    from, all tokens are unknown.  Repeated rows are all scored.

    Counts of words beyond the most frequent are joined; as none of those is
    frequent, no key of that join is hot."""
    scratch = Scratch(docs.sparkSession, "hmm")
    learn = learn.select(F.col(text).cast("binary").alias("body"))
    counts, table = count_words(learn, scratch)
    model = train(learn, counts, scratch)
    norm = np.log10(counts.tokens + 0.5 * (counts.distinct + 1))
    end = np.log10(counts.texts + 0.5)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, known, base, within, rare, rare_sizes, streams = [], [], [], [], [], [], []
            for part in slices(batch.column(1)):
                words = Words(part)
                n, classes = counts.look_up(words)
                seen, sums = n >= 0, lambda x, cuts=words.cuts: np.diff(np.concatenate([[0], np.cumsum(x)])[cuts])
                logs = np.where(seen, np.log10(np.maximum(n, 0) + 0.5), 0)
                shared = classes > OWN_CLASSES
                share = np.where(shared, logs - counts.ending_norms[np.maximum(classes - 1 - OWN_CLASSES, 0)], 0)
                sizes.append(np.diff(words.cuts))
                known.append(sums(seen))
                base.append(sums(logs))
                within.append(sums(share))
                rare.append(words.hashes[~seen])
                rare_sizes.append(sums(~seen))
                streams.append(classes.astype(np.int16))
            if not sizes:
                continue
            sizes, known, base, within, rare, rare_sizes, streams = map(
                np.concatenate, (sizes, known, base, within, rare, rare_sizes, streams))
            path = log10_likelihood(streams, np.concatenate([[0], np.cumsum(sizes)]), model)
            yield pa.record_batch([
                batch.column(0), pa.array(sizes + 1), pa.array(known.astype(np.int64) + (counts.texts > 0)),
                pa.array(base + end - (sizes + 1) * norm), pa.array(path + within),
                lists(rare.view(np.int64), np.concatenate([[0], np.cumsum(rare_sizes)]).astype(np.int64))],
                [key, "n_tokens", "known", "base", "path", "rare"])

    walked = (docs.select(key, F.col(text).cast("binary").alias("_text"))
              .mapInArrow(walk, keyed(docs, key, "n_tokens long, known long, base double, path double, rare array<long>"))
              .withColumn("row", F.monotonically_increasing_id()))
    walked = scratch.save(walked, "walked")
    rare = (walked.select("row", F.explode("rare").alias("word")).join(table.select("word", "n"), "word", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"), F.count("n").alias("found")))
    more = F.coalesce("more", F.lit(0.0))
    return (walked.drop("rare").join(rare, "row", "left")
            .select(key, "n_tokens", (F.col("known") + F.coalesce("found", F.lit(0))).alias("n_known"),
                    F.lit(counts.tokens).cast("long").alias("train_tokens"),
                    (F.col("base") + more).alias("base_score"), (F.col("path") + more).alias("score")))
