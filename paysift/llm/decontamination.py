"""Benchmark items in training texts, also with other numbers and names.

Texts and items are brought to templates: numbers, units and names become
typed placeholders.  Windows of five words are joined by hash, as they are
written and as templates.  Windows count together if they lie in one passage,
about as far apart as in the item.  There, each name of the item must stand for
one name of the text: windows that take another one don't count.  Numbers are
bound to their place, as equal numbers in an item may be equal by chance; a text
may change one of them or both.  Short items have few telling windows or none,
and are compared as a whole.

Where nouns are written with capitals, as in German, a capital tells no name, so
in such texts only numbers and units are placeholders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.joins import only_buckets_of
from paysift.llm.scratch import Scratch

#: Placeholders.  A digit can't clash with a word, as all numbers are replaced.
NUMBER, UNIT, NAME = "0", "2", "1"
UNITS = ("mm cm m km kg g mg lb lbs oz ml l ms s sec min h hr hrs hour hours minute minutes second seconds day days "
         "week weeks month months year years mile miles foot feet inch inches meter meters metre metres gram grams "
         "liter liters litre litres dollar dollars cent cents euro euros percent degree degrees").split()
#: Words that open a question.  They are never names: "Who is the king of Spain?" isn't asked by "Juan is the king of Spain."
QUESTION_WORDS = ("Who Whose Whom What When Where Which Why How Wer Wessen Wem Wen Was Wann Wo Wohin Woher Welche Welcher Welches "
                  "Warum Wie Qui Que Quoi Quand Où Quel Quelle Quels Quelles Pourquoi Comment Combien Quién Quiénes Qué Cuándo "
                  "Dónde Cuál Cuáles Cómo Cuánto Cuánta Cuántos Cuántas").split()
#: Frequent German words, and the part of a text's words from which on it counts as German.
GERMAN = ("der die das und ist ein eine einen einem einer den dem des nicht mit von zu zum zur im am an für auf sich auch wie viele hat "
          "haben sind wird werden war aus bei nach wenn dann als er sie es wer was wo welche welcher welches").split()
GERMAN_SHARE = 0.15
CAPITALISED = rf"(?!(?:{'|'.join(QUESTION_WORDS)})(?!\p{{L}}))\p{{Lu}}\p{{Ll}}+"
BETWEEN_WORDS = r"[^\p{L}\p{N}]+"
#: Letters of scripts that put no spaces between words; each counts as a word.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def plain(text) -> F.Column:
    """Text with the marks inside numbers removed (1,000 and 3.5 are one word)
    and spaces around letters that are words."""
    text = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?<=\p{N})[.,](?=\p{N})", "")
    return F.regexp_replace(text, UNSPACED, " $1 ")


def numbers(text) -> F.Column:
    """Numbers, and units after a number, as placeholders."""
    text = F.regexp_replace(text, r"\p{N}+", NUMBER)
    return F.regexp_replace(text, rf"{NUMBER}( ?)(?:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", f"{NUMBER}$1{UNIT}")


def with_names(text) -> F.Column:
    """Capitalised words within a sentence as placeholders, too."""
    return F.regexp_replace(text, rf" (?<=[\p{{L}}\p{{N}},;] ){CAPITALISED}", f" {NAME}")


def with_openers(text) -> F.Column:
    """Also the capitalised words that open a sentence."""
    return F.regexp_replace(text, rf"(?<![\p{{L}}\p{{N}}]){CAPITALISED}", NAME)


def _read(df: DataFrame, text: str, *keep: str) -> DataFrame:
    """The words of a text as written (``_said``) and as a template; every word
    stays one word.  A capitalised word that opens a sentence may be a name or
    not: it is one in ``_words`` and none in ``_within``."""
    def split(words) -> F.Column:
        return F.array_remove(F.split(F.lower(words), BETWEEN_WORDS), "")

    capital_nouns = F.size(F.filter("_said", lambda w: w.isin(GERMAN))) >= GERMAN_SHARE * F.size("_said")
    return (df.select(*keep, plain(F.col(text)).alias("_text")).select("*", split("_text").alias("_said"), numbers("_text").alias("_numbers"))
            .select("*", F.when(capital_nouns, F.lit(None)).otherwise(with_names("_numbers")).alias("_template"))
            .select(*keep, "_said", split(F.coalesce("_template", "_numbers")).alias("_within"),
                    split(F.coalesce(with_openers("_template"), "_numbers")).alias("_words")))


def _hashes(at: str, *sizes: int) -> F.Column:
    """Hashes of the windows of ``sizes`` words at a place, in every reading.
    Words past the end don't count, so there it is the hash of a shorter window."""
    return F.array_distinct(F.array(*[F.xxhash64(F.slice(form, F.col(at) + 1, size)) for size in sizes
                                      for form in ("_said", "_within", "_words")]))


def _item_windows(items: DataFrame, size: int, least_words: int, least_share: float) -> DataFrame:
    """Windows of each item that have ``least_words`` words besides
    placeholders, and their number.  Items with so few that none may be missed
    have one window, with all their words in ``whole``; ``names`` has the word at
    each place of a window that is a name, else null; ``kinds`` is their
    template, or null if it has too few plain words to tell the item."""
    def telling(words) -> F.Column:
        return F.size(F.filter(words, lambda w: w > "9")) >= least_words

    read = _read(items, "_t", "item").where(F.size("_said") > 0)
    places = F.filter(F.sequence(F.lit(0), F.size("_words") - 1),
                      lambda at: (at + size <= F.size("_words")) & telling(F.slice("_words", at + 1, size)))
    names = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.when(
        F.get("_words", F.col("item_at") + i) == NAME, F.get("_said", F.col("item_at") + i)))
    short = F.size("_places") - 1 < least_share * F.size("_places")
    return (read.withColumn("_places", places)
            .select("*", F.when(short, F.col("_said")).alias("whole"), F.when(short & telling("_words"), F.col("_words")).alias("kinds"),
                    F.when(short, 1).otherwise(F.size("_places")).alias("windows"),
                    F.explode(F.when(short, F.array(F.lit(0))).otherwise(F.col("_places"))).alias("item_at"))
            .select("item", "whole", "kinds", "windows", "item_at", F.size("_said").alias("length"), names.alias("names"),
                    F.explode(_hashes("item_at", size)).alias("window")))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                      item: str = "item_id", item_text: str = "text", size: int = 5, least_words: int = 3,
                      least_share: float = 0.8) -> DataFrame:
    """One row per document and benchmark item it holds: key, ``text_hash``,
    ``item`` and ``share``, the part of the item's windows found in the text.

    Items are found from a share of ``least_share`` within one passage up, short ones only as a
    whole; with fewer than ``least_words`` words besides placeholders, they are
    found only as written.  Texts and items without a word match nothing;
    repeated rows give the same match once."""
    scratch = Scratch(docs.sparkSession, "decontamination")
    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("_t"))
    items = scratch.save(_item_windows(items, size, least_words, least_share), "items")
    short = items.where("whole is not null").agg(F.max(F.size("whole")).alias("longest"),
                                                 F.collect_set(F.least(F.size("whole"), F.lit(size))).alias("sizes")).first()
    sizes = sorted({size, *short["sizes"]})

    bodies = docs.select(F.col(key).alias("_key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("_t"))
    places = F.when(F.size("_said") >= sizes[0], F.sequence(F.lit(0), F.size("_said") - sizes[0]))
    here = (_read(bodies, "_t", "_key", "text_hash").select("*", F.explode(places).alias("at"))
            .select("*", F.explode(_hashes("at", *sizes)).alias("window")))
    following = [F.slice(form, F.col("at") + 1, max(short["longest"] or 0, size)).alias(form) for form in ("_said", "_words")]
    found = only_buckets_of(here, "window", items, "window").select("_key", "text_hash", "window", "at", *following).join(items, "window")
    # In a short item each name stands for the word at its first place.
    found = found.where(f"""whole is null or forall(sequence(0, size(whole) - 1), i ->
                           (get(_said, i) = whole[i] or get(_words, i) = kinds[i]) and
                           (coalesce(kinds[i] <> '{NAME}', true) or get(_said, i) = get(_said, int(array_position(whole, whole[i])) - 1)))""")
    # Passages are as long as the item and overlap by half, so that each place of an item lies well within one.
    begins = (F.col("at") - F.col("item_at")) * 2 / F.col("length")
    taken = F.filter(F.zip_with("names", F.slice("_said", 1, size), lambda name, value: F.struct(name.alias("name"), value.alias("value"))),
                     lambda pair: pair["name"].isNotNull())
    passages = (found.select("_key", "text_hash", "item", "windows", F.struct("item_at", taken.alias("taken")).alias("hit"),
                             F.explode(F.array(F.floor(begins), F.floor(begins) + 1)).alias("passage"))
                .groupBy("_key", "text_hash", "item", "passage").agg(F.collect_set("hit").alias("hits"), F.max("windows").alias("windows"))
                .where(F.size(F.array_distinct("hits.item_at")) >= least_share * F.col("windows")))
    # Each name takes the value that it has most often in the passage.
    pairs = passages.select("*", F.flatten("hits.taken").alias("pairs"))
    usual = F.transform(F.array_distinct("pairs.name"), lambda name: F.array_max(F.transform(
        F.array_distinct(F.filter("pairs", lambda p: p["name"] == name)),
        lambda own: F.struct(F.size(F.filter("pairs", lambda p: p == own)).alias("n"), own.alias("pair"))))["pair"])
    agreeing = F.filter("hits", lambda hit: F.size(F.array_except(hit["taken"], F.col("usual"))) == 0)
    share = F.size(F.array_distinct(F.transform(agreeing, lambda hit: hit["item_at"]))) / F.col("windows")
    return (pairs.select("*", usual.alias("usual")).select(F.col("_key").alias(key), "text_hash", "item", share.alias("share"))
            .where(F.col("share") >= least_share).groupBy(key, "text_hash", "item").agg(F.max("share").alias("share")))


def decontaminate(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row per document: key, ``kept`` (false if it holds a benchmark
    item), ``n_items`` and ``top_share``.  ``options``: see benchmark_matches."""
    scratch = Scratch(docs.sparkSession, "decontaminate")
    found = benchmark_matches(docs, benchmark, key, text, **options).groupBy(F.col(key).alias("_key"), "text_hash").agg(
        F.count(F.lit(1)).alias("n_items"), F.max("share").alias("top_share"))
    found = scratch.save(found, "found")
    rows = docs.select(key, F.xxhash64(text).alias("_hash"))
    return (rows.join(found, (F.col("_hash") == F.col("text_hash")) & F.col(key).eqNullSafe(F.col("_key")), "left")
            .select(key, F.col("n_items").isNull().alias("kept"), F.coalesce("n_items", F.lit(0)).alias("n_items"),
                    F.coalesce("top_share", F.lit(0.0)).alias("top_share")))
