"""Blocking and allowing pages by their url.

A list of host and path rules decides first.  Its verdicts label the urls it
covers; FP-growth mines the token combinations that go with a verdict there,
and those decide about the urls that no rule covers.  A combination is looked
up by its rarest token, so common tokens such as a top-level domain never
multiply rows.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.exactdedup import folded
from paysift.llm.scratch import Scratch

VERDICT = "verdict:"


def host_and_path(url) -> tuple[F.Column, F.Column]:
    """Host after the first ``://``, with A-Z lower-cased, and path without
    query and fragment.  Both are empty for null and where ``://`` is missing."""
    url = F.coalesce(url, F.lit(""))
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return folded(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def listed_rule(host, path, rules: dict[str, str]) -> tuple[F.Column, F.Column]:
    """The longest rule that fits, and its verdict; null if none does.  Rules
    are written ``host/path``; a host stands for its subdomains too."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name in sorted(rules, key=len):
        domain, _, start = name.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, rules[name]).otherwise(verdict)
    return rule, verdict


def url_tokens(url, host, path) -> F.Column:
    """Distinct tokens: parts of the host without its top-level domain, parts of
    the path and names of query fields, each with its kind; digits are written
    as one 0."""
    def parts(kind, text, pattern):
        found = F.filter(F.split(F.regexp_replace(text, r"\d+", "0"), pattern), lambda x: x != "")
        return F.transform(found, lambda x: F.concat(F.lit(kind), x))

    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    return F.array_distinct(F.concat(parts("host:", F.regexp_replace(host, r"\.[^.]*$", ""), r"[.-]"), parts("path:", F.lower(path), r"[/.]"),
                                     parts("query:", F.regexp_replace(query, r"=[^&]*", ""), "&")))


def mine_rules(labelled: DataFrame, min_support: float = 0.002, min_confidence: float = 0.9) -> DataFrame:
    """Token combinations that predict a verdict: ``needs`` (sorted tokens),
    ``says``, ``confidence`` and ``support``.

    ``labelled`` has ``tokens`` and ``verdict``.  At most tokens per url /
    ``min_support`` single tokens are frequent.  A combination is dropped if it
    says no more than the same one with a token less."""
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit(VERDICT), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = (model.associationRules.where(F.col("consequent")[0].startswith(VERDICT))
             .select(F.array_sort("antecedent").alias("needs"),
                     F.substring(F.col("consequent")[0], len(VERDICT) + 1, 100).alias("says"), "confidence", "support"))
    rules = Scratch(labelled.sparkSession, "url-rules").save(rules, "rules")
    less = (rules.select("needs", "says", "confidence", F.explode("needs").alias("_one"))
            .select("needs", "says", "confidence", F.array_remove("needs", F.col("_one")).alias("_less")))
    known = rules.select(F.col("needs").alias("_less"), "says", F.col("confidence").alias("_known"))
    redundant = less.join(known, ["_less", "says"]).where("_known >= confidence").select("needs", "says").distinct()
    return rules.join(redundant, ["needs", "says"], "left_anti")


def judge_urls(pages: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url",
               default: str = "allow", **mining) -> DataFrame:
    """One row per page: key, ``host``, ``path``, ``rule``, ``verdict`` and
    ``mined``, the tokens that decided where no rule did.

    Of the mined combinations that fit, the one with the highest confidence,
    then support, decides; without one the verdict is ``default``.  Null and
    odd urls have no tokens; repeated rows are all judged."""
    scratch = Scratch(pages.sparkSession, "urls")
    host, path = host_and_path(F.col(url))
    split = pages.select(key, F.col(url).alias("_url"), host.alias("host"), path.alias("path"))
    rule, verdict = listed_rule(F.col("host"), F.col("path"), rules)
    judged = split.select(key, "host", "path", rule.alias("rule"), verdict.alias("verdict"),
                          url_tokens(F.col("_url"), F.col("host"), F.col("path")).alias("tokens"),
                          F.monotonically_increasing_id().alias("row"))
    judged = scratch.save(judged, "judged")
    labelled = judged.where("verdict is not null")
    if labelled.isEmpty():
        return judged.select(key, "host", "path", "rule", F.lit(default).alias("verdict"), F.lit(None).cast("string").alias("mined"))

    mined = scratch.save(mine_rules(labelled, **mining), "mined")
    open_pages = judged.where("verdict is null").select("row", "tokens")
    often = open_pages.select(F.explode("tokens").alias("token")).groupBy("token").count()
    index = (mined.select("*", F.explode("needs").alias("token")).join(often, "token")
             .groupBy("needs", "says", "confidence", "support").agg(F.min_by("token", F.struct("count", "token")).alias("token")))
    index = scratch.save(index, "index")
    best = (open_pages.select("row", "tokens", F.explode("tokens").alias("token")).join(index, "token")
            .where(F.size(F.array_except("needs", "tokens")) == 0)
            .groupBy("row").agg(F.max(F.struct("confidence", "support", "needs", "says")).alias("best")))
    return (judged.join(best, "row", "left")
            .select(key, "host", "path", "rule", F.coalesce("verdict", "best.says", F.lit(default)).alias("verdict"),
                    F.array_join("best.needs", " ").alias("mined")))
