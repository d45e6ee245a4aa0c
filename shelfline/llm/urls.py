"""Verdicts on URLs: listed rules first, a learned judgement for the rest.

Rules name hosts and path prefixes.  URLs that a rule fits are labelled by it, and
boosted trees learn from those labels how allowed and blocked URLs look: length, depth,
share of digits, entropy, parameters and how often their suffix is blocked on other sites.
The trees judge the URLs that no rule fits.  They block only above a score that few allowed
URLs reach among labelled ones kept from training, so labels that teach little block little.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.session import new_stage_root, stage

# Host (with its subdomains), path prefix and verdict.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
FEATURES = ("length", "depth", "digit_share", "entropy", "parameters", "host_labels", "suffix_blocked")
# Sites are dealt to so many folds; a URL's suffix statistic comes from the other folds.
FOLDS = 5
# One labelled URL in so many is kept from training to set the score from which URLs are blocked.
HELD_OUT = 5
# The share of allowed URLs that may be blocked by mistake.
WRONGLY_BLOCKED = 0.02
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple = RULES) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; both null if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for at, start, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == at) | host.endswith(f".{at}")) & path.startswith(start)
        name = F.when(fits, F.lit(at + start)).otherwise(name)
        verdict = F.when(fits, F.lit(says)).otherwise(verdict)
    return name, verdict


def lexical(df: DataFrame) -> DataFrame:
    """Add the features that the URL's characters give, and its suffix (the host's last label).

    Entropy leaves the suffix out: its letters would tell it, and with it what the rules say.
    """
    text = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    chars = F.split(F.regexp_replace(text, r"^([^/?#]*://[^/?#]*)\.[^./?#]*", "$1"), "")
    shares = F.transform(F.array_distinct(chars), lambda c: F.size(F.filter(chars, lambda x: x == c)) / F.size(chars))
    return (df.withColumn("length", F.length(text).cast("double"))
            .withColumn("depth", F.regexp_count("path", F.lit("/")).cast("double"))
            .withColumn("digit_share", F.regexp_count(text, F.lit("[0-9]")) / size)
            .withColumn("entropy", F.aggregate(shares, F.lit(0.0), lambda total, p: total - p * F.log2(p)))
            .withColumn("parameters", F.regexp_count(text, F.lit("[?&][^=&#]*=")).cast("double"))
            .withColumn("host_labels", F.size(F.split("host", r"\.")).cast("double"))
            .withColumn("suffix", F.substring_index("host", ".", -1)))


def fit(labelled: DataFrame, seed: int = 11) -> GBTClassificationModel | None:
    """Boosted trees for P(blocked), or None if there are no URLs of both kinds to learn from.

    All URLs given are learned from.  Their features are written once, since every boosting step reads them again.
    """
    known = stage(labelled.select("features", "blocked"), f"{new_stage_root(labelled.sparkSession)}/labelled")
    if known.select("blocked").distinct().count() < 2:
        return None
    trees = GBTClassifier(labelCol="blocked", maxIter=10, maxDepth=4, maxBins=32, seed=seed)
    return trees.fit(known)


def add_suffix_blocked(seen: DataFrame) -> DataFrame:
    """Add how often labelled URLs of the same suffix are blocked on sites of other folds.

    A site is the last two labels of a host.  Its URLs mostly share their rules, so a
    statistic with its own labels in it would only repeat what the rules say.
    """
    site = F.substring_index("host", ".", -2)
    seen = seen.withColumn("_fold", F.pmod(F.xxhash64(site), F.lit(FOLDS)))
    counts = (seen.filter("says is not null").groupBy(F.col("suffix").alias("_suffix"), F.col("_fold").alias("_of"))
              .agg(F.sum("blocked").alias("_blocked"), F.count("*").alias("_labelled")))
    folds = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(FOLDS - 1).cast("long")))
    # Half a blocked and half an allowed URL are added to each suffix, so that rare ones stay undecided.
    others = (counts.withColumn("_for", folds).filter("_for <> _of").groupBy("_suffix", "_for")
              .agg(((F.sum("_blocked") + 0.5) / (F.sum("_labelled") + 1.0)).alias("suffix_blocked")))
    return (seen.join(others, (F.col("suffix") == F.col("_suffix")) & (F.col("_fold") == F.col("_for")), "left")
            .fillna(0.5, ["suffix_blocked"]).drop("_fold", "_suffix", "_for"))


def held_out() -> Column:
    """Whether a labelled URL is kept from training."""
    return F.pmod(F.xxhash64(F.lit("held out"), "url"), F.lit(HELD_OUT)) == 0


def threshold(model: GBTClassificationModel, held: DataFrame) -> float:
    """The score that at most WRONGLY_BLOCKED of all allowed URLs in ``held`` exceed, 0.5 at least.

    Without allowed URLs to tell it from, nothing is to be blocked: 1.  The percentile is exact and counts
    equal scores together; few differ, since a score is a sum over the leaves of a few small trees.
    """
    scores = model.transform(held.filter("blocked = 0")).select(vector_to_array("probability")[1].alias("score"))
    found = scores.agg(F.expr(f"percentile_disc({1 - WRONGLY_BLOCKED}) within group (order by score)")).first()[0]
    return 1.0 if found is None else max(0.5, found)


def judge(pages: DataFrame, rules: tuple = RULES) -> DataFrame:
    """Page_id, host, path, rule, verdict and score (P(blocked); null where a rule decides).

    A null URL, or one without ``://``, has an empty host and path, fits no rule and is
    judged by its other features.  Without labels of both
    kinds, URLs that no rule fits are allowed.  Repeated rows each get the same verdict.
    """
    split = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule, says = matching_rule(F.col("host"), F.col("path"), rules)
    seen = lexical(split.withColumn("rule", rule).withColumn("says", says))
    seen = stage(seen.withColumn("blocked", (F.col("says") == "block").cast("double")),
                 f"{new_stage_root(pages.sparkSession)}/urls")
    known = add_suffix_blocked(seen)
    ready = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known)
    labelled = ready.filter("says is not null")
    model, above = fit(labelled.filter(~held_out())), 1.0
    if model is None:
        scored = ready.withColumn("score", F.lit(0.0))
    else:
        above = threshold(model, labelled.filter(held_out()))
        scored = model.transform(ready).withColumn("score", vector_to_array("probability")[1])
    learned = F.when(F.col("score") > above, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("says", learned).alias("verdict"),
                         F.when(F.col("says").isNull(), F.col("score")).alias("score"))
