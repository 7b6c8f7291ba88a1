"""Sets of values that occur together in groups of rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnscope.operators.materialize import materialize


def frequent_combinations(rows: DataFrame, group: str, value: str, per_thousand: float = 1.0) -> DataFrame:
    """Sets of two or more values that at least ``per_thousand`` of a thousand groups have in full.

    Returns ``codes`` (the set in byte order), ``groups``, ``share_pct`` of all groups with a value, and ``lift``: that share
    over the one expected if values were independent. Groups with the same values are counted together first, so later steps work on the few
    different sets. Sets grow by one value a level, and only from frequent ones, as no rare set has a frequent superset.
    Rows with a null group or value are left out; repeated rows change nothing.
    """
    pairs = rows.where(F.col(group).isNotNull() & F.col(value).isNotNull()).select(F.col(group).alias("group"), F.col(value).alias("value")).distinct()
    pairs = materialize(pairs)
    total = pairs.select("group").distinct().count()
    least = total * per_thousand / 1000
    single = pairs.groupBy("value").count().where(F.col("count") >= least)
    single = {row["value"]: row["count"] for row in single.collect()}  # at most 1000 / per_thousand values a group
    baskets = pairs.where(F.col("value").isin(*single)).groupBy("group").agg(F.array_sort(F.collect_set("value")).alias("has"))
    baskets = materialize(baskets.where("size(has) > 1").groupBy("has").agg(F.count(F.lit(1)).alias("n")))
    level = baskets.select("has", "n", F.explode("has").alias("last")).select("has", "n", F.array("last").alias("codes"))
    found = []
    while True:
        later = F.filter("has", lambda code: code > F.element_at("codes", -1))
        grown = level.select("has", "n", "codes", F.explode(later).alias("next")).select("has", "n", F.array_append("codes", F.col("next")).alias("codes"))
        frequent = materialize(grown.groupBy("codes").agg(F.sum("n").alias("groups")).where(F.col("groups") >= least))
        found.append(frequent)
        if frequent.isEmpty():
            break
        level = materialize(grown.join(frequent.select("codes"), "codes", "left_semi").select("has", "n", "codes"))
    share = F.col("groups") / F.lit(float(max(1, total)))
    alone = F.create_map(*(F.lit(x) for code, n in single.items() for x in (code, n / total))) if single else F.lit(None).cast("map<string,double>")
    expected = F.aggregate("codes", F.lit(1.0), lambda product, code: product * alone[code])
    return reduce(DataFrame.union, found).select("codes", "groups", (share * 100).alias("share_pct"), (share / expected).alias("lift"))
