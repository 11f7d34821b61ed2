"""Clusters, importance samples and page texts against plain versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from paysift.llm import clustering, importance, pageblocks, pagetext, samplepages


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _plain_clusters(rows, k, rounds):
    cells = [(i, [max(-2**60, min(2**60, math.floor(1024 * x))) for x in v]) for i, v in rows]
    centres = [v for _, v in sorted((_hash(f"3:{'' if i is None else i}"), v) for i, v in cells)[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for _, v in cells:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, vs in groups.items():
            centres[n] = [sum(x) // len(vs) for x in zip(*vs, strict=True)]
    return [(i, nearest(v)[1], min(nearest(v)[0], 2**63 - 1)) for i, v in cells], centres


VECTORS = "vec_id long, embedding array<float>, cells string, cluster int"


@pytest.mark.parametrize("k", [1, 3, 60])
def test_centroid_clusters(spark, k):
    rng = random.Random(k)
    good = [(i, [float(np.float32(rng.gauss(i % 3, 0.7))) for _ in range(4)]) for i in range(50)]
    good += [good[3], good[3], (None, good[4][1]), (70, [0.0, -0.0, 5e5, 1.5]), (71, [3e38, 0.0, 0.0, -3e38])]
    bad = [(80, None), (81, []), (82, [1.0] * 5), (83, [1.0, None, 1.0, 1.0]), (84, [1.0, math.nan, 1.0, 1.0]), (85, [math.inf] * 4)]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in good + bad], VECTORS).repartition(3)
    members, clusters = clustering.centroid_clusters(vectors, k, 4)
    want, centres = _plain_clusters(good, k, 10)
    assert sorted(map(tuple, members.collect()), key=str) == sorted(want, key=str)
    found = {r.cluster: r for r in clusters.collect()}
    assert {n: r.centroid for n, r in found.items()} == {n: centres[n] for _, n, _ in want}
    assert {n: r.inertia for n, r in found.items()} == {n: min(2**63 - 1, sum(d for _, c, d in want if c == n)) for n in found}


def test_clusters_of_nothing(spark):
    for found in clustering.centroid_clusters(spark.createDataFrame([], VECTORS), 8, 4):
        assert found.collect() == []


def test_checksums():
    rng = random.Random(1)
    data = np.frombuffer(rng.randbytes(3000), np.uint8)
    cuts = [(rng.randrange(2000), rng.choice([0, 1, 2, 7, 7, 7, 255, 256, 257, 900])) for _ in range(200)]
    starts, lengths = np.array(cuts).T
    assert importance.checksums(data, starts, lengths).tolist() == [zlib.crc32(data[s:s + n]) for s, n in cuts]


DOCS = "doc_id long, text string, weight string, before long, n_words long"


def test_importance_sample(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(80)] + ["Été", "日本", "x" * 300, "42"]
    texts = [rng.choice([" ", ", ", "_", "\n"]).join(rng.choices(words, k=rng.randint(15, 60))) for _ in range(150)]
    texts += [None, "", " .,;", "one", "A b", texts[0], "\x00".join(words), " ".join(rng.choices(words, k=30_000)), "y" * 100_000]
    docs = list(enumerate(texts)) + [(3, texts[3])]
    target = [texts[5], " ".join(words[:30]), None]

    def features(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        return len(w), [zlib.crc32(" ".join(w[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]

    seen = [(i, *features(t)) for i, t in docs]
    s, t = Counter(b for *_, f in seen for b in f), Counter(b for x in target for b in features(x)[1])
    all_s, all_t = s.total() + 10000, t.total() + 10000
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in s}
    want = []
    for i, n, f in seen:
        weight = sum(gain[b] for b in f)
        draw = (int(_hash(f"42:{i}")[:8], 16) + 0.5) / 2**32
        want.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log(draw))), None, n])
    fit = sorted((r for r in want if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(fit[:20 * len(fit) // 100]):
        row[4] = rank + 1
    found = importance.importance_sample(spark.createDataFrame([(*d, "x", 1, 2) for d in docs], DOCS).repartition(4),
                                         spark.createDataFrame([(x,) for x in target], "text string"), percent=20)
    assert sorted(map(tuple, found.collect()), key=str) == sorted((tuple(r[:5]) for r in want), key=str)


def test_importance_sample_of_nothing(spark):
    none = spark.createDataFrame([], DOCS)
    assert importance.importance_sample(none, none).collect() == []


def test_label_chances_and_decoding():
    rng = np.random.default_rng(3)
    gains, moves, lengths = rng.normal(0, 2, (4, 5)), rng.normal(0, 1, (2, 2)), np.array([5, 1, 3, 2])
    chance, pairs, whole = pagetext.expected(np.where(np.arange(5) < lengths[:, None], gains, 0), lengths, moves)
    all_pairs = np.zeros((2, 2))
    for row, n in enumerate(lengths):
        odds = {y: math.exp(sum(gains[row, i] * y[i] for i in range(n)) + sum(moves[a, b] for a, b in itertools.pairwise(y)))
                for y in itertools.product((0, 1), repeat=int(n))}
        total = sum(odds.values())
        assert whole[row] == pytest.approx(math.log(total))
        assert chance[row, :n] == pytest.approx([sum(p for y, p in odds.items() if y[i]) / total for i in range(n)])
        for y, p in odds.items():
            for a, b in itertools.pairwise(y):
                all_pairs[a, b] += p / total
        model = pagetext.BlockModel(gains[row], moves)
        assert tuple(map(int, model.labels([[i] for i in range(n)]))) == max(odds, key=odds.get)
    assert pairs == pytest.approx(all_pairs)


@pytest.fixture(scope="module")
def model(spark):
    return pagetext.train(samplepages.labelled_pages(spark))


def test_held_out_pages(model):
    pages = [pageblocks.Page(samplepages.sample_page(i)).blocks for i in range(100_000, 100_300)]
    right = [got == label for p in pages for got, (_, _, label) in zip(model.labels([f for _, f, _ in p]), p, strict=True)]
    assert sum(right) / len(right) > 0.985


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><a href="/">Site</a></header><nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav><!-- <p>no</p> -->
<div class="cookie-notice"><p>We use cookies &amp; more.</p></div><article><h1>The  title</h1><p><b>First&nbsp;text,
with words.<br>Next &lt;line&gt;.<p>Short.</p><div class="ad">Buy this now.</div><p>The end of the text.</article>
<section class="comments"><h2>Comments</h2><p>I liked this text a lot, thank you.</p></section><form><label>Mail</label></form>
<footer>&copy; Site</footer></body></html>"""
TEXT = "The title\n\nFirst text, with words. Next <line>.\n\nShort.\n\nThe end of the text."


def test_page_texts(spark, model):
    pages = {1: PAGE, 2: None, 3: "", 4: "<p", 5: "<nav><a href=x>Menu</a></nav>", 6: PAGE,
             7: "<article>" + "<p>Some more words, for a long page." * 20_000 + "</article>", 8: PAGE.upper().replace("CLASS=", "class=")}
    docs = spark.createDataFrame([(i, h, "x", 1) for i, h in pages.items()], "page_id long, html string, text string, _html int")
    found = {r.page_id: r.text for r in pagetext.extract_text(docs, model).collect()}
    assert found[1] == found[6] == TEXT
    assert [found[i] for i in (2, 3, 4, 5)] == [""] * 4
    assert found[7].count("\n\n") == 19_999
    assert found[8].count("\n\n") == 3
    assert pagetext.extract_text(docs.limit(0), model).collect() == []


@pytest.mark.parametrize("piece", ["<a ", "<!--", "a<", '<a x="', "<svg>", "<p>x", "<div>x", "</div>", "<a =", "</", "&", "<textarea>"])
def test_broken_markup_takes_linear_time(piece):
    pageblocks.Page(piece * 100_000)
