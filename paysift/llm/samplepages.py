"""Labelled pages to train text extraction on, made up from common page layouts.

Each page has an article and some of the parts that surround articles on the
web, in varying order, with varying tags, class names and invented words.
``data-main`` marks what belongs to the main text.  Some pages have no
telling tags or class names, so that the shape of the text has to tell.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Usual tags and class names of a page's parts.
ARTICLE = ("article main section div", "article content post entry story text body article-body post-content entry-content main-content page")
PARTS = {
    "menu": ("nav nav ul div", "nav menu navbar navigation breadcrumb breadcrumbs links topnav main-nav tabs toc pagination pager"),
    "header": ("header div div", "header masthead topbar site-header branding logo hero top"),
    "footer": ("footer div div", "footer site-footer copyright legal bottom colophon imprint credits"),
    "sidebar": ("aside div div section", "sidebar widget related recent trending popular recommended more side rail teaser"),
    "notice": ("div div section aside p", "notice cookie cookies consent banner alert gdpr privacy popup modal overlay message warning disclaimer"),
    "advert": ("div div aside section", "ad ads advert advertisement promo promotion sponsored sponsor banner commercial marketing"),
    "form": ("form div", "form search login signup newsletter subscribe subscription contact register feedback"),
    "comments": ("section div div ol", "comments comment comment-list replies discussion responses reviews thread disqus guestbook"),
    "share": ("div ul p", "share social sharing follow tags buttons byline-links tools actions"),
}
SYLLABLES = "an ber con de en er est fa gi ha in ka lo mi nt on per qua re sch se ta the ti tion un ver wo za é ü ño".split()
NOTICES = ("We use cookies to improve this site.", "Please accept our cookies to continue.", "Your browser is out of date.",
           "This site is for subscribers only.", "Maintenance is planned for tonight.", "Read our privacy policy.")
ADVERTS = ("Buy now and save!", "Sponsored content.", "Limited offer, order today.", "Advertisement", "Try it free for a month.")


class _Writer:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)
        self.named = self.rng.random() < 0.93

    def word(self) -> str:
        return "".join(self.rng.choices(SYLLABLES, k=self.rng.randint(1, 4)))

    def words(self, least: int, most: int) -> str:
        return " ".join(self.word() for _ in range(self.rng.randint(least, most))).capitalize()

    def prose(self, least: int, most: int) -> str:
        """Sentences of ``least`` to ``most`` words in all, rarely with a link."""
        left, found = self.rng.randint(least, most), []
        while left > 0:
            n = min(left, self.rng.randint(1, 18))
            found.append(self.words(n, n) + self.rng.choice(".....?!"))
            left -= n
        if self.rng.random() < 0.15:
            found.insert(self.rng.randint(0, len(found)), self.link(1, 4))
        return " ".join(found)

    def link(self, least: int = 1, most: int = 3) -> str:
        return f'<a href="/{self.word()}">{self.words(least, most)}</a>'

    def wrap(self, kind: tuple[str, str], inner: str, label: str = "") -> str:
        """``inner`` in an element of the kind, named for it or by chance; some
        parts around the main text hold a lone paragraph instead."""
        if label.endswith('"no"') and self.rng.random() < 0.25:
            inner = f"<p>{self.prose(2, 40)}</p>"
        tags, names = (x.split() for x in kind)
        tag = self.rng.choice(tags) if self.named else self.rng.choice(["div", "div", "section", "table"])
        name = names[0] if self.rng.random() < 0.3 else self.rng.choice(names)
        if not self.named or (tag not in ("div", "section", "p") and self.rng.random() < 0.4):
            name = self.word()
        elif self.rng.random() < 0.3:
            name = self.rng.choice([f"{self.word()} {name}", f"{name}-{self.word()}", f"{self.word()}_{name}"])
        attribute = self.rng.choice(["class", "class", "id"]) if self.named or self.rng.random() < 0.3 else "data-x"
        return f'<{tag} {attribute}="{name}"{label}>{inner}</{tag}>'

    def part(self, kind: str) -> str:
        rng = self.rng
        if kind in ("menu", "share"):
            items = [self.link() for _ in range(rng.randint(2, 12))]
            inner = rng.choice(["<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>", " | ".join(items)])
        elif kind == "header":
            inner = rng.choice([self.link(), f"<h1>{self.words(1, 4)}</h1>", f"<p>{self.prose(3, 10)}</p>"]) + rng.choice(["", self.link()])
        elif kind == "footer":
            inner = rng.choice(["&copy; ", "Copyright ", ""]) + self.word() + rng.choice([" &middot; ", ". ", "<br>"]) + rng.choice(
                [self.prose(2, 30), self.link(), f"<p>{self.prose(3, 20)}</p>"])
        elif kind == "sidebar":
            inner = f"<h3>{self.words(1, 4)}</h3>" + "".join(
                rng.choice([f"<p>{self.prose(3, 40)}</p>", f"<div>{self.link(3, 9)}</div>"]) for _ in range(rng.randint(1, 5)))
        elif kind == "notice":
            inner = rng.choice([self.prose(3, 30), rng.choice(NOTICES), f"<p>{self.prose(4, 30)}</p><button>{self.words(1, 2)}</button>"])
        elif kind == "advert":
            inner = rng.choice([self.prose(2, 30), rng.choice(ADVERTS), f"<p>{self.prose(3, 30)}</p>", self.link(2, 8)])
        elif kind == "form":
            inner = (f"<label>{self.words(1, 4)}</label><input name=q>" + rng.choice(["", f"<p>{self.prose(4, 20)}</p>"])
                     + f"<select><option>{self.words(1, 2)}<option>{self.words(1, 2)}</select><button>{self.words(1, 2)}</button>")
        else:
            inner = rng.choice(["", f"<h2>{self.words(1, 3)}</h2>"]) + "".join(self._comment() for _ in range(rng.randint(1, 8)))
        return self.wrap(PARTS[kind], inner, ' data-main="no"')

    def _comment(self) -> str:
        tag = self.rng.choice(["div", "li", "p", "article", "article", 'div class="comment"', 'article class="comment-body"', 'li class="reply"'])
        return f"<{tag}><b>{self.word()}</b> {self.prose(2, 60)}</{tag.split()[0]}>"

    def _paragraph(self) -> str:
        text = self.prose(*self.rng.choice([(1, 6), (8, 60), (8, 60), (40, 200)]))
        return self.rng.choices([
            f"<p>{text}</p>", f"<p>{text}", f"<p><b>{text}<br>", f"<h2>{self.words(1, 8)}</h2>", f"<div>{text}</div>",
            f"<blockquote><p>{text}</p></blockquote>", f"<pre>{text}</pre>",
            "<ul>" + "".join(f"<li>{self.prose(1, 20)}</li>" for _ in range(3)) + "</ul>",
            f"<figure><img src=x><figcaption>{self.prose(2, 12)}</figcaption></figure>",
            f"<table><tr><th>{self.words(1, 2)}<td>{self.words(1, 3)}</table>"], [12, 3, 3, 3, 2, 1, 1, 1, 1, 1])[0]

    def page(self) -> str:
        rng = self.rng
        parts = [self._paragraph() for _ in range(rng.randint(1, 14))]
        if rng.random() < 0.06:
            return f'<body data-main="yes">{rng.choice([self.prose(1, 60), "".join(parts)])}</body>'
        for kind in rng.sample(["advert", "sidebar", "form", "share", "comments", "comments", "notice", "menu"], rng.choice([0, 1, 2, 3])):
            parts.insert(len(parts) if kind == "comments" else rng.randint(1, len(parts)), self.part(kind))
        title = rng.choice([f"<h1>{self.words(1, 12)}</h1>", f"<header><h1>{self.words(2, 12)}</h1></header>", ""])
        article = self.wrap(ARTICLE, title + "".join(parts), ' data-main="yes"')
        if rng.random() < 0.3:
            article = self.wrap(("div main", "container wrapper page layout row main"), article)
        before = [self.part(k) for k in ("notice", "header", "menu", "advert", "form", "sidebar") if rng.random() < 0.45]
        after = [self.part(k) for k in ("share", "comments", "sidebar", "advert", "form", "menu", "notice") if rng.random() < 0.3]
        rng.shuffle(before)
        footer = self.part("footer") if rng.random() < 0.8 else ""
        return f"<html><head><title>{self.words(2, 9)}</title></head><body>{''.join(before)}{article}{''.join(after)}{footer}</body></html>"


def sample_page(seed: int) -> str:
    return _Writer(seed).page()


def labelled_pages(spark: SparkSession, n: int = 2500, first: int = 0) -> DataFrame:
    """``n`` made-up pages (html) with labels; the same numbers give the same pages."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([sample_page(i) for i in batch.column(0).to_pylist()], pa.string())], ["html"])

    return spark.range(first, first + n).mapInArrow(write, "html string")
