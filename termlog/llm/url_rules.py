"""URL filter: listed rules, and association rules mined from the URLs they judge.

DataFrame operations and Spark's FP-growth only.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlog.llm.common import stored


def host_of(url: Column) -> Column:
    """From after the first `://` to the next `/`, `?` or `#`, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to `?` or `#`; empty without `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def listed_rule(rules: dict[str, str]) -> Column:
    """The longest rule (`host/path`) that fits columns host and path, or null.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, slash, path = rule.partition("/")
        same = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        found = F.when(same & F.col("path").startswith(slash + path), F.lit(rule)).otherwise(found)
    return found


def url_tokens(url: Column) -> Column:
    """The distinct parts of a URL, marked by where they stand; digits become one 0.

    Host labels, path segments and names of query fields; pure numbers say nothing
    and are left out.
    """
    def parts(text: Column, split: str, mark: str) -> Column:
        named = F.transform(F.split(text, split), lambda part: F.regexp_replace(part, "[0-9]+", "0"))
        return F.transform(F.filter(named, lambda part: ~part.isin("", "0")), lambda part: F.concat(F.lit(mark), part))

    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^?#]*\?([^#]*)", 1)
    fields = F.regexp_replace(query, "=[^&]*", "")
    return F.array_distinct(
        F.concat(parts(F.col("host"), r"\.", "host:"), parts(F.col("path"), "/", "path:"), parts(fields, "&", "query:"))
    )


def twins(labelled: DataFrame, min_support: float) -> DataFrame:
    """One row with a map from each frequent token to the first of those in exactly the same URLs.

    A set of n such tokens would make 2^n combinations that all say the same. At most
    1 / `min_support` times the tokens of a URL are frequent.
    """
    least = min_support * labelled.count()
    tokens = labelled.select("tokens", F.monotonically_increasing_id().alias("row")).select("row", F.explode("tokens").alias("token"))
    where = [F.count("*").alias("urls"), F.bit_xor(F.xxhash64("row")).alias("rows"), F.bit_xor(F.xxhash64("row", F.lit(1))).alias("again")]
    frequent = stored(tokens.groupBy("token").agg(*where).where(F.col("urls") >= least), "frequent-tokens")
    first = frequent.groupBy("urls", "rows", "again").agg(F.min("token").alias("first"))
    others = frequent.join(first, ["urls", "rows", "again"]).where("token != first")
    return others.agg(F.map_from_entries(F.collect_list(F.struct("token", "first"))).alias("twins"))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """(tokens, verdict, confidence, support, key): rules from (tokens, verdict) rows.

    `key` is the rule's rarest token, under which the inverted index files it.
    """
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("="), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0].startswith("=")).select(
        F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], 2, 9).alias("verdict"), "confidence", "support"
    )
    often = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    return (
        rules.withColumn("token", F.explode("tokens")).join(often, "token")
        .groupBy("tokens", "verdict", "confidence", "support").agg(F.min_by("token", F.struct("freq", "token")).alias("key"))
    )


def filter_urls(
    pages: DataFrame,
    rules: dict[str, str],
    id_col: str = "page_id",
    url_col: str = "url",
    min_support: float = 0.005,
    min_confidence: float = 0.9,
) -> DataFrame:
    """One row per page: id, host, path, rule, verdict.

    `rules` maps listed rules to `block` or `allow`; where one fits, the longest
    decides. The URLs decided so are the labels from which FP-growth mines token
    combinations; a combination counts from `min_support` of the labelled URLs and
    `min_confidence` on. A URL that no listed rule fits takes the verdict of the
    mined rule of highest confidence (then support, then `block`) whose tokens it
    has, or `allow`. Tokens that always occur together count as one.

    Null URLs and URLs without `://` have an empty host and path. Repeated rows are
    repeated in the result. No rows give no rows.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).select(
        "id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")
    )
    verdict = F.lit(None).cast("string")
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(decision)).otherwise(verdict)
    judged = stored(
        rows.withColumn("rule", listed_rule(rules)).withColumn("verdict", verdict).withColumn("tokens", url_tokens(F.col("url"))),
        "judged-urls",
    )
    labelled = judged.where("verdict is not null")
    decided = labelled.select("id", "host", "path", "rule", "verdict")
    open_urls = judged.where("verdict is null")
    if labelled.isEmpty():
        mined = open_urls.select(F.xxhash64("tokens").alias("set"), F.lit(None).cast("string").alias("mined")).limit(0)
    else:
        known = judged.withColumn("twins", stored(twins(labelled, min_support), "equal-tokens").scalar())
        merged = F.transform("tokens", lambda token: F.coalesce(F.try_element_at("twins", token), token))
        known = known.withColumn("tokens", F.array_distinct(merged)).drop("twins")
        labelled, open_urls = known.where("verdict is not null"), known.where("verdict is null")
        index = stored(mine_rules(labelled, min_support, min_confidence), "url-rules").withColumnsRenamed(
            {"tokens": "needed", "verdict": "mined"}
        )
        sets = open_urls.select("tokens", F.xxhash64("tokens").alias("set")).distinct()
        fits = (
            sets.withColumn("key", F.explode("tokens")).join(index, "key")
            .where(F.size(F.array_except("needed", "tokens")) == 0)
        )
        mined = fits.groupBy("set").agg(F.max_by("mined", F.struct("confidence", "support", F.col("mined") == "block")).alias("mined"))
        mined = stored(mined, "mined-verdicts")
    rest = open_urls.withColumn("set", F.xxhash64("tokens")).join(mined, "set", "left")
    return decided.unionByName(
        rest.select("id", "host", "path", "rule", F.coalesce("mined", F.lit("allow")).alias("verdict"))
    ).withColumnRenamed("id", id_col)
