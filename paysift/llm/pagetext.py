"""The main text of web pages, without menus, notices, adverts and comments.

A page is a sequence of leaf blocks.  A linear-chain conditional random field,
trained on labelled pages, weighs each block's features (the tags and class
names around it, its length, links and punctuation) and how labels follow one
another; Viterbi decoding gives the likeliest labels of the whole page.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.pageblocks import PLACES, Page
from paysift.llm.scratch import keyed


@dataclass
class BlockModel:
    """Log weights for a block being main text, and for each pair of labels in a row."""

    weights: np.ndarray
    moves: np.ndarray

    def labels(self, features: list[list[int]]) -> list[bool]:
        """The likeliest labels of a page's blocks (Viterbi)."""
        (oo, om), (mo, mm) = self.moves.tolist()
        other = main = 0.0
        came: list[tuple[bool, bool]] = []
        for number, places in enumerate(features):
            if number:
                came.append((main + mo > other + oo, main + mm > other + om))
                other, main = max(other + oo, main + mo), max(other + om, main + mm)
            main += float(self.weights[places].sum())
        found = [main > other] if features else []
        for before in reversed(came):
            found.append(before[found[-1]])
        return found[::-1]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    return np.logaddexp(*np.moveaxis(x, axis, 0))


def expected(gains: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For pages of blocks padded to one length: the chance of each block being
    main text, how often each pair of labels is expected in a row, and the log
    of each page's sum over all labellings."""
    pages, longest = gains.shape
    scores = np.stack([np.zeros_like(gains), gains], axis=2)
    ahead, back = np.zeros((longest, pages, 2)), np.zeros((longest, pages, 2))
    ahead[0] = scores[:, 0]
    for t in range(1, longest):
        ahead[t] = _log_sum(ahead[t - 1][:, :, None] + moves, 1) + scores[:, t]
    for t in range(longest - 2, -1, -1):
        on = _log_sum(moves + (scores[:, t + 1] + back[t + 1])[:, None, :], 2)
        back[t] = np.where((t + 1 < lengths)[:, None], on, 0)
    both = ahead + back
    whole = _log_sum(both[0], 1)
    pairs = (ahead[:-1, :, :, None] + moves + (scores.transpose(1, 0, 2)[1:] + back[1:])[:, :, None, :]
             - whole[None, :, None, None])
    inside = (np.arange(1, longest)[:, None] < lengths)[:, :, None, None]
    return np.exp(both[:, :, 1] - whole).T, np.exp(np.where(inside, pairs, -np.inf)).sum(axis=(0, 1)), whole


def minimise(slope_at: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, rounds: int,
             memory: int = 8) -> np.ndarray:
    """The lowest point of a smooth convex function, by limited-memory BFGS."""
    value, slope = slope_at(x)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(rounds):
        way, shares = -slope, []
        for step, bend in reversed(past):
            shares.append(step @ way / (step @ bend))
            way = way - shares[-1] * bend
        way = way * (past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1]) if past else 1 / (np.linalg.norm(slope) + 1e-12))
        for (step, bend), share in zip(past, reversed(shares), strict=True):
            way = way + (share - bend @ way / (step @ bend)) * step
        length, fall = 1.0, slope @ way
        while True:
            new_value, new_slope = slope_at(x + length * way)
            if new_value <= value + 1e-4 * length * fall or length < 1e-6:
                break
            length /= 2
        if value - new_value < 1e-7 * abs(value):
            return x
        if (new_slope - slope) @ way > 0:
            past = [*past[1 - memory:], (length * way, new_slope - slope)]
        x, value, slope = x + length * way, new_value, new_slope
    return x


def fit(pages: list[list[tuple[list[int], bool]]], rounds: int = 80, decay: float = 1e-4) -> BlockModel:
    """The weights under which the labels of all pages are likeliest; ``decay``
    holds weights near zero that few pages speak for."""
    pages = [p for p in pages if p]
    if not pages:
        return BlockModel(np.zeros(PLACES), np.zeros((2, 2)))
    lengths = np.array([len(p) for p in pages])
    inside = np.arange(lengths.max()) < lengths[:, None]
    labels = np.array([label for p in pages for _, label in p], float)
    blocks = [places for p in pages for places, _ in p]
    places, owner = np.concatenate(blocks), np.repeat(np.arange(len(blocks)), [len(b) for b in blocks])
    follows = np.arange(len(blocks))[~np.isin(np.arange(len(blocks)), np.cumsum(lengths) - lengths)]
    seen = np.append(np.bincount(places, labels[owner], PLACES),
                     np.bincount((2 * labels[follows - 1] + labels[follows]).astype(int), minlength=4))

    def slope_at(weights: np.ndarray) -> tuple[float, np.ndarray]:
        gains = np.zeros(inside.shape)
        gains[inside] = np.bincount(owner, weights[places], len(blocks))
        chance, pairs, whole = expected(gains, lengths, weights[PLACES:].reshape(2, 2))
        found = np.append(np.bincount(places, chance[inside][owner], PLACES), pairs.ravel())
        return ((whole.sum() - seen @ weights) / len(pages) + decay / 2 * weights @ weights,
                (found - seen) / len(pages) + decay * weights)

    weights = minimise(slope_at, np.zeros(PLACES + 4), rounds)
    return BlockModel(weights[:PLACES], weights[PLACES:].reshape(2, 2))


def train(labelled: DataFrame, html: str = "html", most_pages: int = 5000) -> BlockModel:
    """Fit on at most ``most_pages`` labelled pages, in one task.

    In a labelled page, ``data-main="yes"`` or ``"no"`` says for an element and
    all within it, up to the next such attribute, whether it belongs to the
    main text; what has no label doesn't.  Null pages are skipped; with no
    pages, the model finds no main text."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = [[(places, label) for _, places, label in Page(h).blocks] for b in batches for h in b.column(0).to_pylist()]
        model = fit(pages)
        yield pa.record_batch([pa.array([model.weights.tobytes()]), pa.array([model.moves.tobytes()])], ["weights", "moves"])

    sample = labelled.select(F.col(html).alias("html")).where("html is not null").limit(most_pages)
    found = sample.coalesce(1).mapInArrow(learn, "weights binary, moves binary").collect()
    if not found:
        return fit([])
    return BlockModel(np.frombuffer(found[0]["weights"]), np.frombuffer(found[0]["moves"]).reshape(2, 2))


def main_text(html: str | None, model: BlockModel) -> str:
    blocks = Page(html or "").blocks
    labels = model.labels([places for _, places, _ in blocks])
    return "\n\n".join(text for (text, _, _), label in zip(blocks, labels, strict=True) if label)


def extract_text(pages: DataFrame, model: BlockModel, key: str = "page_id", html: str = "html") -> DataFrame:
    """One row per page: key and ``text``, its main blocks joined by an empty line.

    Character references are decoded and white space within a block becomes one
    space.  Null and empty pages, and pages without main text, give empty text.
    Pages are read whole, in time proportional to their length; repeated rows
    are all returned, and other columns aren't read."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (main_text(h.as_py(), model) for h in batch.column(1))
            yield pa.record_batch([batch.column(0), pa.array([t.encode("utf-8", "replace") for t in texts], pa.binary())
                                   .cast(pa.string())], [key, "text"])

    return pages.select(key, F.col(html).alias("_html")).mapInArrow(extract, keyed(pages, key, "text string"))
