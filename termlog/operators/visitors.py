"""Visitors of the site: cookies joined through shared tokens, and what their views have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlog.operators.graph import connected_components
from termlog.operators.http import non_empty, top_k_per_group
from termlog.session import cut_lineage

#: Page of one job advert.
ADVERT_PATH = r"^/jobs/[0-9]+\z"


def visitor_components(http: DataFrame) -> DataFrame:
    """(node, component) of the graph that links each request's cookie with its remember-me token.

    Cookies are nodes `c:<jsessionid>`, tokens `t:<rememberme>`. 'c:' sorts before 't:', so the
    component of a visitor with a cookie is named after their smallest cookie.
    """
    cookie, token = F.concat(F.lit("c:"), non_empty("jsessionid")), F.concat(F.lit("t:"), non_empty("rememberme"))
    links = http.select(F.coalesce(cookie, token).alias("src"), F.coalesce(token, cookie).alias("dst")).distinct()
    return connected_components(links, "src", "dst")


def stitched_visitors(http: DataFrame) -> DataFrame:
    """(jsessionid, visitor, cookies) of every cookie: its visitor's smallest cookie and number of cookies."""
    cookies = visitor_components(http).where(F.col("node").startswith("c:"))
    sizes = cookies.groupBy("component").agg(F.count(F.lit(1)).alias("cookies"))
    return cookies.join(sizes, "component").select(
        F.substring("node", 3, 1 << 30).alias("jsessionid"), F.substring("component", 3, 1 << 30).alias("visitor"), "cookies"
    )


def advert_views(http: DataFrame, visitors: DataFrame) -> DataFrame:
    """(visitor, item): each advert that a visitor looked at, once."""
    seen = http.where(F.col("path").rlike(ADVERT_PATH)).select("jsessionid", F.col("path").alias("item")).distinct()
    return seen.join(visitors.select("jsessionid", "visitor"), "jsessionid").select("visitor", "item").distinct()


def similar_items(views: DataFrame, k: int = 10, busiest: int = 8) -> DataFrame:
    """(item, rank, other, common, similarity): each item's `k` others with the most similar visitors.

    `views` holds distinct (visitor, item) pairs. `common` is the number of visitors who saw both
    items; similarity divides it by those who saw at least one. Ties go to the smaller `other`.

    Visitors in common are counted by pairing the items of each visitor, except for the `busiest`
    ones: a crawler that saw every item would pair them all. Which of the busiest saw an item is a
    bit mask instead. Among items that share only such visitors with a given item, and equally many
    of them, those with the fewest visitors are the most similar; so the first k + 1 of each kind
    suffice as candidates and the result stays exact.
    """
    views = cut_lineage(views)
    crawlers = views.groupBy("visitor").count().orderBy(F.desc("count"), "visitor").limit(busiest).collect()
    bit = F.lit(0)
    for place, row in enumerate(crawlers):
        bit = F.when(F.col("visitor") == row.visitor, F.lit(1 << place)).otherwise(bit)
    views = views.withColumn("bit", bit)
    items = cut_lineage(views.groupBy("item").agg(F.count(F.lit(1)).alias("visitors"), F.bit_or("bit").alias("mask")))

    others = items.select(*[F.col(c).alias(f"other_{c}") for c in items.columns]).withColumnRenamed("other_item", "other")
    rest = views.where("bit = 0")
    paired = (
        rest.join(items, "item").drop("bit")
        .join(rest.select("visitor", F.col("item").alias("other")).join(others, "other"), "visitor")
        .where("item != other")
        .groupBy("item", "visitors", "mask", "other", "other_visitors", "other_mask").count()
        .select("item", "visitors", "other", "other_visitors", (F.col("count") + F.bit_count(F.col("mask").bitwiseAND(F.col("other_mask")))).alias("common"))
    )

    smallest = [F.asc("other_visitors"), F.asc("other")]
    shared = F.bit_count(F.col("mask").bitwiseAND(F.col("other_mask")))
    leading = top_k_per_group(others.where("other_mask != 0"), ["other_mask"], smallest, k + 1, "place").drop("place")
    by_mask = leading.select("*", F.explode(F.sequence(F.lit(1), F.lit((1 << busiest) - 1))).alias("mask")).withColumn("common", shared)
    by_mask = top_k_per_group(by_mask.where("common > 0"), ["mask", "common"], smallest, k + 1, "place")
    through_busiest = items.join(by_mask, "mask").where("item != other").select(
        "item", "visitors", "other", "other_visitors", F.col("common").cast("long").alias("common")
    )

    # a pair found both ways has its full number of visitors only in `paired`
    pairs = paired.unionByName(through_busiest).groupBy("item", "other", "visitors", "other_visitors").agg(F.max("common").alias("common"))
    scored = pairs.withColumn("similarity", F.col("common") / (F.col("visitors") + F.col("other_visitors") - F.col("common")))
    return top_k_per_group(scored, ["item"], [F.desc("similarity"), F.asc("other")], k).select(
        "item", "rank", "other", "common", "similarity"
    )
