"""Drawing documents that resemble a target collection.

A text's features are its runs of one to three words, each hashed to a bucket
by CRC-32.  A bucket that is more frequent in the target than in the corpus
speaks for a document; with random noise added, the highest scores are a sample
weighted by likeness.  The checksums of all distinct features of a batch are
taken together: features of equal length form a matrix of bytes whose columns
are folded in one after the other.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.prefixsums import running_totals
from paysift.llm.scratch import Scratch, keyed
from paysift.llm.words import LOWER, raw, slices

BUCKETS = 10_000
LONGEST_RUN = 3

#: Bytes of words once A-Z is lower-cased: digits, letters and all that isn't ASCII.
WORD = np.zeros(256, dtype=bool)
WORD[48:58] = WORD[97:123] = WORD[128:] = True

#: The reversed CRC-32 polynomial's remainder for every byte.
REMAINDERS = np.arange(256, dtype=np.uint32)
for _ in range(8):
    REMAINDERS = np.where(REMAINDERS & 1, (REMAINDERS >> 1) ^ np.uint32(0xEDB88320), REMAINDERS >> 1)

#: Features of more bytes are rare and of many lengths; they are taken one by one.
LONG_FEATURE = 256


def checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each stretch of ``data``."""
    found = np.zeros(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    sizes, firsts = np.unique(lengths[order], return_index=True)
    for size, rows in zip(sizes.tolist(), np.split(order, firsts[1:]), strict=True):
        if size > LONG_FEATURE:
            found[rows] = [zlib.crc32(data[s:s + size]) for s in starts[rows]]
            continue
        matrix = data[starts[rows][:, None] + np.arange(size)]
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = REMAINDERS[(crc ^ column) & 0xFF] ^ (crc >> 8)
        found[rows] = ~crc
    return found


def run_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of the runs that begin at each word, one row for each run
    length (-1 where the text ends before), and the cuts between texts."""
    data, bounds = raw(texts)
    data = LOWER[data]
    inside = WORD[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    begins = bounds[:-1][bounds[:-1] < len(data)]
    opens[begins] = inside[begins]
    cuts = np.concatenate([[0], np.cumsum(opens)])[bounds]
    n = int(cuts[-1])
    buckets = np.full((LONGEST_RUN, n), -1, np.int64)
    if not n:
        return buckets, cuts
    letters, word = data[inside], np.cumsum(opens)[inside] - 1
    ends = np.cumsum(np.bincount(word, minlength=n))
    stream = np.full(len(letters) + n, 32, np.uint8)
    stream[np.arange(len(letters)) + word] = letters
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    single = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    starts, ends = offsets[:-1] + np.arange(n), ends + np.arange(n)
    final = np.repeat(cuts[1:], np.diff(cuts))
    codes, places = single, np.arange(n)
    for size in range(1, LONGEST_RUN + 1):
        if size > 1:
            fits = places + size - 1 < final[places]
            places = places[fits]
            codes, _ = pd.factorize(codes[fits] * (single.max() + 1) + single[places + size - 1])
            if not len(places):
                break
        example = np.zeros(codes.max() + 1, np.int64)
        example[codes] = places
        crc = checksums(stream, starts[example], ends[example + size - 1] - starts[example])
        buckets[size - 1, places] = (crc % BUCKETS)[codes]
    return buckets, cuts


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for texts in slices(batch.column(0)):
                buckets, _ = run_buckets(texts)
                total += np.bincount(buckets[buckets >= 0], minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    found = np.zeros(BUCKETS, np.int64)
    texts = docs.select(F.col(text).cast("binary").alias("text"))
    for r in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[r["bucket"]] = r["n"]
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, a thousand times the log of how much more frequent it is
    in the target, rounded down; every bucket counts as seen once more."""
    s_all, t_all = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``n_words``, ``n_features`` and ``weight``,
    the sum of its features' gains."""
    gains = np.append(gains, 0)

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for texts in slices(batch.column(1)):
                buckets, cuts = run_buckets(texts)
                sums = [np.concatenate([[0], np.cumsum(x)]) for x in ((buckets >= 0).sum(axis=0), gains[buckets].sum(axis=0))]
                parts.append([np.diff(cuts), *(np.diff(x[cuts]) for x in sums)])
            columns = [np.concatenate(x).astype(np.int64) for x in zip(*parts, strict=True)] if parts else [[]] * 3
            yield pa.record_batch([batch.column(0), *(pa.array(x, pa.int64()) for x in columns)],
                                  [key, "n_words", "n_features", "weight"])

    return (docs.select(key, F.col(text).cast("binary").alias("_text"))
            .mapInArrow(weights, keyed(docs, key, "n_words long, n_features long, weight long")))


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with at least ``least_words`` words, the ``percent`` with the
    highest scores are drawn; ``rank`` counts them from 1 and is null for all
    others.  Equal scores go by the smaller key, null keys first.  The noise
    comes from a hash of the key, so a second run draws the same documents.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased.  Null and empty texts have no features and weigh 0.  Repeated
    rows are documents of their own.  Other columns aren't read."""
    scratch = Scratch(docs.sparkSession, "importance")
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(draw)))
    scored = weigh(docs, gains, key, text).withColumn("score", F.col("weight") + noise)
    scored = scratch.save(scored.withColumn("_last", -F.col("score")).withColumn("_one", F.lit(1)), "scored")
    ranked = running_totals(scored.where(F.col("n_words") >= least_words), scratch, "ranked", [], ["_last", key], "_one")
    drawn = F.when(F.col("before") < F.floor(F.col("total") * percent / 100), F.col("before") + 1)
    columns = [key, "n_features", "weight", "score"]
    return (ranked.select(*columns, drawn.cast("long").alias("rank"))
            .unionByName(scored.where(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("long").alias("rank"))))
