"""Token counts of whole texts under a public tokenizer.

The tokenizer splits at white space before anything else, so a text's count is
the sum over its words.  Each task looks words up in two tiers: a compact
table of the most frequent words' lengths, sent to every task, and a cache in
the worker for the rest, filled by encoding each new word once.  Nothing but
the documents' own counts leaves a task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.scratch import keyed
from paysift.llm.words import Words, slices

#: A worker's cache starts afresh beyond this many words.
CACHE_WORDS = 1 << 20


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@lru_cache(maxsize=2)
def _cache(path: str) -> dict[int, int]:
    return {}


def _lengths(path: str, words: Words, places: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Token counts of the words at ``places``; hashes are distinct."""
    cache = _cache(path)
    if len(cache) > CACHE_WORDS:
        cache.clear()
    new = [(h, words.text(i).decode("utf-8", "replace")) for h, i in zip(hashes.tolist(), places.tolist(), strict=True)
           if h not in cache]
    encoded = _tokenizer(path).encode_batch_fast([w for _, w in new], add_special_tokens=False)
    known = {h: len(e) for (h, _), e in zip(new, encoded, strict=True)}
    found = np.fromiter((known[h] if h in known else cache[h] for h in hashes.tolist()), np.int64, len(hashes))
    cache.update(known)
    return found


def _is_special(text: bytes) -> bool:
    """Special tokens are told apart by case, so texts that may hold one are
    encoded whole instead of by lower-cased words."""
    return b"<|" in text


def _count(path: str, texts: pa.Array, frequent: np.ndarray, known: np.ndarray) -> np.ndarray:
    words = Words(texts)
    found = np.zeros(len(words), np.int64)
    at = np.minimum(np.searchsorted(frequent, words.hashes), max(len(frequent) - 1, 0))
    hit = frequent[at] == words.hashes if len(frequent) else np.zeros(len(words), bool)
    found[hit] = known[at[hit]]
    misses = np.flatnonzero(~hit)
    if len(misses):
        hashes, first, back = np.unique(words.hashes[misses], return_index=True, return_inverse=True)
        found[misses] = _lengths(path, words, misses[first], hashes)[back]
    totals = np.concatenate([[0], np.cumsum(found)])
    counts = totals[words.cuts[1:]] - totals[words.cuts[:-1]]
    if b"<|" in words.data.tobytes():
        for i, text in enumerate(texts.to_pylist()):
            if text and _is_special(text):
                counts[i] = len(_tokenizer(path).encode(text.decode("utf-8", "replace"), add_special_tokens=False))
    return counts


def frequent_words(docs: DataFrame, tokenizer: str, text: str = "text", sample_rows: int = 4000,
                   sample_chars: int = 1 << 14, size: int = 1 << 16) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``size`` most frequent words in the beginnings of the
    first ``sample_rows`` documents, sorted, and their token counts.  The
    sample only decides which words are looked up fast, not any result."""
    sample = docs.select(F.substring(text, 1, sample_chars).alias("text")).take(sample_rows)
    words = Words(pa.array([(r.text or "").encode() for r in sample], pa.binary()))
    hashes, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
    top = np.sort(np.argsort(-n, kind="stable")[:size])
    return hashes[top], _lengths(tokenizer, words, first[top], hashes[top])


def token_counts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer`` is the path of a ``tokenizers`` file whose normaliser lower-
    cases and whose words end at white space; every executor must have it.
    Counts equal the library's for the whole text, without added begin or end
    tokens.  Null and empty texts count 0; repeated rows are all returned."""
    frequent, known = frequent_words(docs, tokenizer, text)
    known = known.astype(np.int32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [_count(tokenizer, texts, frequent, known) for texts in slices(batch.column(1))]
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(np.concatenate([[], *n]).astype(np.int64))],
                                  [key, "n_bytes", "n_tokens"])

    return (docs.select(key, F.col(text).cast("binary").alias("_text"),
                        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("_bytes"))
            .mapInArrow(count, keyed(docs, key, "n_bytes long, n_tokens long")))
