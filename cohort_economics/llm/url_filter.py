"""URL filtering by rules, then by the ratio of two character language models.

A rule decides for its host, all subdomains and all paths below its own. Every other URL
is judged by two smoothed variable-order Markov models of characters, one of accepted and
one of rejected URLs: by how much better, per byte, the second explains it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_economics.llm import contexts
from cohort_economics.llm.broadcasts import shared_value
from cohort_economics.llm.text import utf8
from cohort_economics.session import materialize
from cohort_economics.sources.tables import table_path

# Rules of this corpus: host and path, and what happens to URLs below them.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Words of host names that mark example URLs of unwanted sites: gambling, advertising, adult content, spam.
REJECTED_WORDS = ("casino", "poker", "bet", "slot", "lottery", "ad", "adserver", "tracker", "click",
                  "porn", "xxx", "adult", "escort", "viagra", "pill", "spam", "spammer")
# The models learn from all example URLs. They keep contexts that occur so often and make up one in so many places of
# the examples of a kind, which bounds them whatever the number of URLs.
LEAST_CONTEXT = 16
MOST_CONTEXTS = 1 << 16

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Host of a URL, A-Z lower-cased; empty if the URL is null or has no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """Path of a URL without query and fragment; empty if the URL is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, below = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + below)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _forms(word: str) -> list[str]:
    """A word with its plural and its form in -ing."""
    plural = word[:-1] + "ies" if word.endswith("y") else word + "s"
    return [word, plural, word + "es", word + "ing", word + word[-1] + "ing"]


def example_class(host: Column, rejected_words: Sequence[str]) -> Column:
    """Whether a host is an example of rejected or accepted ones; null if that is in doubt.

    A rejected word counts in all its forms. It is in doubt whether one of four letters or
    more inside a longer word means the same.
    """
    forms = [form for word in rejected_words for form in _forms(word)]
    whole = host.rlike(rf"(^|[.\-_0-9])({'|'.join(forms)})([.\-_0-9]|$)")
    return (F.when(whole, "rejected").when(host.rlike("|".join(form for form in forms if len(form) > 3)), None)
            .otherwise("accepted"))


def examples_of(urls: DataFrame, rejected_words: Sequence[str] = REJECTED_WORDS) -> DataFrame:
    """All URLs that are examples of a class, as ``text`` and ``class``, from the columns ``text`` and ``host``."""
    return urls.where(F.col("host") != "").select(
        "text", example_class(F.col("host"), rejected_words).alias("class")).where("class IS NOT NULL")


def _scored(urls: DataFrame, model: contexts.ContextModel) -> DataFrame:
    """Add ``log_ratio``: bits per byte that the model of rejected URLs needs more than the other."""
    shared = shared_value(urls.sparkSession, model)
    names = urls.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        accepted, rejected = model.classes.index("accepted"), model.classes.index("rejected")
        for batch in batches:
            data, offsets = utf8(batch.column(names.index("text")))
            bits = model.code_lengths(data, offsets)
            ratio = (bits[:, rejected] - bits[:, accepted]) / np.maximum(np.diff(offsets), 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ratio)], [*names, "log_ratio"])

    kinds = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in urls.schema.fields)
    return urls.mapInArrow(score, f"{kinds}, log_ratio double")


def filter_urls(pages: DataFrame, rules: dict[str, str] = RULES,
                rejected_words: Sequence[str] = REJECTED_WORDS) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``log_ratio`` to pages with a ``url`` column.

    URLs whose host name contains a rejected word are the rejected examples, the others the
    accepted ones, without those in doubt. The models learn from all examples and judge all
    URLs, so they also reject hosts that only resemble the rejected ones. Accepted examples
    that do so are left out, and the models learn again. The threshold lies halfway between
    the ratio that 99.9% of accepted examples exceed and the one that 99% of rejected
    examples stay below. Without examples on both sides nothing is known against a URL,
    and it is allowed; so is an empty or null URL. Columns of the same names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "log_ratio")
    url = F.col("url")
    parts = pages.withColumns({"host": host_of(url), "path": path_of(url)})
    parts = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(rules)))
    by_rule = F.lit(None).cast("string")
    for rule, decision in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(decision)).otherwise(by_rule)
    parts = parts.withColumn("text", F.concat("host", "path")) if "text" not in pages.columns else \
        parts.withColumnRenamed("text", "_page_text").withColumn("text", F.concat("host", "path"))
    examples = materialize(pages.sparkSession, examples_of(parts, rejected_words), "url_examples")
    model = contexts.fit(examples, escape="interpolated", least=LEAST_CONTEXT, most=MOST_CONTEXTS)
    if len(model.classes) == 2:
        # An accepted example that the model of rejected URLs explains better is one that the words have missed.
        examples = _scored(examples, model).where("class = 'rejected' OR log_ratio > 0").select("text", "class")
        model = contexts.fit(examples, escape="interpolated", least=LEAST_CONTEXT, most=MOST_CONTEXTS)
    if len(model.classes) == 2:
        limits = _scored(examples, model).agg(
            F.percentile_approx(F.when(F.col("class") == "accepted", F.col("log_ratio")), 0.001).alias("low"),
            F.percentile_approx(F.when(F.col("class") == "rejected", F.col("log_ratio")), 0.99).alias("high")).first()
        judged = _scored(parts, model)
        blocked = (F.col("host") != "") & (F.col("log_ratio") < (limits["low"] + limits["high"]) / 2)
    else:
        judged, blocked = parts.withColumn("log_ratio", F.lit(None).cast("double")), F.lit(False)
    judged = judged.withColumn(
        "verdict", F.coalesce(by_rule, F.when(blocked, "block").otherwise("allow"))).drop("text")
    if "text" in pages.columns:
        judged = judged.withColumnRenamed("_page_text", "text")
    return judged.select(*pages.columns, "host", "path", "rule", "verdict", "log_ratio")


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Every page with its host, path, the rule that fits, and whether to keep it."""
    pages = spark.read.parquet(table_path(base, "pages")).select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "log_ratio")
