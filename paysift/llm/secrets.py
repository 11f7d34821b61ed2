"""Secrets in whole texts: known forms, and strings that a tokenizer can't
compress.

A vocabulary learned from ordinary text packs about four characters into a
token, but hardly two of a random string.  Long runs of key characters with so
few characters per token are reported as ``random``, unless they are digests
or identifiers.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.scratch import keyed
from paysift.llm.words import raw, slices

#: Order in which spans that begin together are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
UUID = re.compile(rb"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
#: Lengths of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 in hexadecimal digits.
DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}
#: How a public byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _members(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


HEX = _members(b"0123456789abcdef")
KEY = _members(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-")


@lru_cache(maxsize=2)
def _vocabulary(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _runs(data: np.ndarray, cuts: np.ndarray, members: np.ndarray, least: int) -> dict[int, list[tuple[int, int]]]:
    """By text, the longest runs of member bytes that have ``least`` or more."""
    if len(data) < least:
        return {}
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = members[data]
    change = inside[1:] != inside[:-1]
    inner = cuts[1:-1][(cuts[1:-1] > 0) & (cuts[1:-1] < len(data))]
    met = np.unique(inner[members[data[inner]] & members[data[inner - 1]]])  # runs that meet where one text ends
    edges = np.sort(np.concatenate([np.flatnonzero(change), met, met]))
    begins, ends = edges[::2], edges[1::2]
    found: dict[int, list[tuple[int, int]]] = {}
    for b, e in zip(begins[ends - begins >= least].tolist(), ends[ends - begins >= least].tolist(), strict=True):
        i = int(np.searchsorted(cuts, b, side="right")) - 1
        found.setdefault(i, []).append((b - int(cuts[i]), e - int(cuts[i])))
    return found


def is_random(run: bytes, path: str, most_chars_per_token: float) -> bool:
    """Whether a run has too few characters per token to be words, and is no
    digest, UUID or identifier (letters only, or digits only)."""
    if UUID.fullmatch(run) or run.isalpha() or run.isdigit() or not re.search(rb"\d", run) or not re.search(rb"[A-Za-z]", run):
        return False
    if len(run) in DIGEST_LENGTHS and re.fullmatch(rb"[0-9a-f]+|[0-9A-F]+", run):
        return False
    return len(run) <= most_chars_per_token * len(_vocabulary(path).encode_ordinary(run.decode()))


def _listed(text: bytes, spans: list[tuple[int, int, int]]) -> str:
    """kind:start:end in code points, by start and then kind."""
    if not text.isascii():
        points = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
        spans = [(int(points[b]), k, int(points[e])) for b, k, e in spans]
    return ",".join(f"{KINDS[k]}:{b}:{e}" for b, k, e in sorted(spans))


def find_secrets(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", least_random: int = 20,
                 most_chars_per_token: float = 2.0) -> DataFrame:
    """One row per document: key, ``n_assign``, ``n_access``, ``n_hex``,
    ``n_random``, ``known`` (spans of the first three kinds) and ``spans``
    (all), both as ``kind:start:end`` with commas between.

    * assign: a word like ``password`` with a value of 8 or more characters
    * access: ``AKIA`` and capitals or digits, 16 or more characters in all
    * hex: 32 or more lower-case hexadecimal digits
    * random: ``least_random`` or more key characters that ``vocabulary`` (the
      path of a file of ranks) packs badly, where no other kind was found

    Null and empty texts have no spans; repeated rows are all returned."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for texts in slices(batch.column(1)):
                data, cuts = raw(texts)
                digits, keys = _runs(data, cuts, HEX, 32), _runs(data, cuts, KEY, least_random)
                whole = data.tobytes()
                for i, (begin, end) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)):
                    one = whole[begin:end]
                    known = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(one) if len(m[1]) >= 8]
                    known += [(m.start(), 1, m.end()) for m in ACCESS.finditer(one) if len(m[0]) >= 16]
                    known += [(b, 2, e) for b, e in digits.get(i, ())]
                    more = [(b, 3, e) for b, e in keys.get(i, ()) if not any(b < y and x < e for x, _, y in known)
                            and is_random(one[b:e], vocabulary, most_chars_per_token)]
                    n = [sum(k == kind for _, k, _ in known) for kind in range(3)]
                    out.append((*n, len(more), _listed(one, known), _listed(one, known + more)))
            columns = list(zip(*out, strict=True)) or [()] * 6
            yield pa.record_batch([batch.column(0), *[pa.array(c, pa.int64()) for c in columns[:4]],
                                   *[pa.array(c, pa.string()) for c in columns[4:]]],
                                  [key, "n_assign", "n_access", "n_hex", "n_random", "known", "spans"])

    return (docs.select(key, F.col(text).cast("binary").alias("_text"))
            .mapInArrow(scan, keyed(docs, key, "n_assign long, n_access long, n_hex long, n_random long, "
                              "known string, spans string")))

