"""URL filter: listed hosts and paths first, then a classifier of host and path.

The classifier is a logistic regression on hashed character n-grams, fitted on
a small table of labelled URLs. Scoring is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lengths of the character n-grams.
GRAMS = (3, 4, 5)
FEATURES = 1 << 16
#: Labelled URLs that must hold an n-gram for it to count; rarer ones would only be learnt by heart.
LEAST_URLS = 5
#: Probability from which the model blocks: a page blocked in error is lost, while one let through meets later filters.
BLOCK_FROM = 0.7
#: Rules are part of the query plan; a longer list belongs in a table of its own.
MAX_RULES = 1000


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _grams(text: Column, mark: str) -> Column:
    """Distinct character n-grams of a text with its ends marked."""
    marked = F.concat(F.lit("^"), text, F.lit("$"))
    parts = [
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.char_length(marked) - (n - 1), F.lit(1))),
            lambda i, n=n: F.concat(F.lit(mark), F.substr(marked, i, F.lit(n))),
        )
        for n in GRAMS
    ]
    return F.array_distinct(F.concat(*parts))


def _prepared(urls: DataFrame, url_col: str) -> DataFrame:
    grams = F.concat(_grams(F.col("host"), "h"), _grams(F.col("path"), "p"))
    rows = urls.withColumn("host", host_of(F.col(url_col))).withColumn("path", path_of(F.col(url_col)))
    return rows.withColumn("grams", grams)


def fit(labelled: DataFrame, url_col: str = "url", label_col: str = "blocked") -> PipelineModel:
    """Fit on labelled URLs: 1 for those to block, 0 for others. Null labels are left out."""
    rows = labelled.select(F.col(url_col).alias("url"), F.col(label_col).cast("double").alias("label"))
    rows = _prepared(rows.where("label is not null").coalesce(1), "url").select("grams", "label").cache()
    stages = [
        HashingTF(inputCol="grams", outputCol="held", numFeatures=FEATURES, binary=True),
        IDF(inputCol="held", outputCol="features", minDocFreq=LEAST_URLS),
        LogisticRegression(regParam=0.001, maxIter=50, standardization=False),
    ]
    model = Pipeline(stages=stages).fit(rows)
    rows.unpersist()
    return model


def _rule(host: Column, path: Column, rules: Sequence[tuple[str, str]], value: int) -> Column:
    """The rule (0) or verdict (1) of the longest rule that fits; null if none does."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: len(rule[0])):
        name, slash, rest = rule[0].partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        out = F.when(fits, F.lit(rule[value])).otherwise(out)
    return out


def judge(
    urls: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str]], id_col: str, url_col: str = "url"
) -> DataFrame:
    """``(id, host, path, rule, probability, verdict)`` of every URL.

    A rule is ``(host/path, verdict)``, such as ``("example.com/en/", "block")``. It
    fits its host and all subdomains if the path begins with its own; the longest
    one that fits decides, and without one the model does. A null URL, or one
    without ``://``, has an empty host and path, and is judged by the model.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules")
    rows = model.transform(_prepared(urls.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")), "url"))
    probability = vector_to_array("probability")[1]
    learned = F.when(probability >= BLOCK_FROM, "block").otherwise("allow")
    host, path = F.col("host"), F.col("path")
    return rows.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        _rule(host, path, rules, 0).alias("rule"),
        probability.alias("probability"),
        F.coalesce(_rule(host, path, rules, 1), learned).alias("verdict"),
    )
