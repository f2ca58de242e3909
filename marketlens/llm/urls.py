r"""Judging web addresses before their pages are fetched or read, in Spark functions only.

Rules come first: a rule names a host and the start of a path, and the longest
rule that fits decides.  All other addresses are judged by a logistic regression
on the hashed character n-grams of host and path.  It is trained on a small table
of labelled addresses; its weights are one short array, which every task has as a
constant, so judging needs no shuffle.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets of n-grams.
BUCKETS = 1 << 12
#: Characters of the n-grams.
SIZES = (3, 4)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z in lower case; empty if there is no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matched_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits; null if none does.

    A rule is a host, a slash and the start of a path, as in ``example.org/shop/``.
    It also fits subdomains.  The list is short: each address meets every rule.
    Of rules that are equally long, the first one decides.
    """
    fits = F.lit(None)
    for rule, verdict in sorted(reversed(rules), key=lambda r: len(r[0])):
        name, _, start = rule.partition("/")
        here = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        fits = F.when(here, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def ngram_buckets(host: Column, path: Column) -> Column:
    """The bucket of every n-gram of ``^host path``; short addresses have shorter n-grams too."""
    characters = F.split(F.concat(F.lit("^"), host, path), "")

    def buckets(c: Column) -> Column:
        grams = [F.transform(c, lambda _, i: F.pmod(F.xxhash64(F.lit(n), *[F.get(c, i + k) for k in range(n)]), F.lit(BUCKETS)).cast("int"))
                 for n in SIZES]
        return F.concat(*grams)

    # The inner function names the array of characters, so that it is split once.
    return F.element_at(F.transform(F.array(characters), buckets), 1)


def _weighted(buckets: Column, weights: Column, bias: float) -> Column:
    """The decision for an address: its n-grams' mean weight, scaled like in training, and the bias."""
    total = F.aggregate(buckets, F.lit(0.0), lambda a, b: a + F.element_at(weights, b + 1))
    return total / F.sqrt(F.size(buckets)) + bias


def train(labelled: DataFrame, strength: float = 0.001) -> tuple[list[float], float]:
    """Weights and bias of the chance that an address is bad, from ``(url, bad)``.

    ``labelled`` is a small table: each of its rows becomes BUCKETS numbers.  Rows
    without a label are skipped.  If only one label occurs, all addresses get it;
    without any row, all are good.
    """
    rows = labelled.where("bad is not null").select(F.col("bad").cast("double").alias("label"), ngram_buckets(host_of("url"), path_of("url")).alias("grams"))
    seen = {r.label for r in rows.select("label").distinct().collect()}  # two at most
    if len(seen) < 2:
        return [0.0] * BUCKETS, 1.0 if seen == {1.0} else -1.0
    counts = F.transform(F.sequence(F.lit(0), F.lit(BUCKETS - 1)), lambda b: F.size(F.filter("grams", lambda g: g == b)) / F.sqrt(F.size("grams")))
    model = LogisticRegression(regParam=strength, standardization=False).fit(rows.select("label", array_to_vector(counts).alias("features")))
    return model.coefficients.toArray().tolist(), model.intercept


def judge(pages: DataFrame, rules: list[tuple[str, str]], weights: list[float], bias: float) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``bad_score`` (0 to 1) to ``pages``.

    ``rule`` is null where the regression decides, which blocks from a score of one
    half.  A null address, or one without ``://``, has an empty host and path, and
    fits no rule.  Columns with these names are replaced.
    """
    # One text constant, read as an array once, is a far smaller plan than thousands of number constants.
    table = F.split(F.lit(" ".join(map(repr, weights))), " ").cast("array<double>")
    score = 1 / (1 + F.exp(-_weighted(ngram_buckets(F.col("host"), F.col("path")), table, bias)))
    return (pages.drop("rule", "verdict", "bad_score").withColumns({"host": host_of("url"), "path": path_of("url")})
            .withColumn("_matched", matched_rule(F.col("host"), F.col("path"), rules)).withColumn("bad_score", score)
            .withColumns({"rule": F.col("_matched")["rule"],
                          "verdict": F.coalesce(F.col("_matched")["verdict"], F.when(F.col("bad_score") >= 0.5, "block").otherwise("allow"))})
            .drop("_matched"))
