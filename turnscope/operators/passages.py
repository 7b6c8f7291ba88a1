"""Families of texts that share long passages without being near copies of each other.

Equal texts count once while texts are compared. All texts that hold the same run of words form a group, and groups with the same members are
one. A group isn't expanded into pairs: each member is compared with one reference text, which joins all but the reference's
near copies. These are then compared with more and more other members, but only while they are in a family of their own and what
they lack of the reference leaves room for a difference. In the end every pair that could join two families has been compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnscope.operators.graph import connected_components, join_groups
from turnscope.operators.materialize import materialize

#: Members that a near copy of the reference is compared with at first, and how much that grows with each round.
FIRST_PARTNERS, GROWTH = 8, 8


def words_of(text: str) -> Column:
    """Lower-case words between white space."""
    return F.array_remove(F.split(F.lower(text), r"(?U)\s+"), "")


def runs_of(words: str, size: int) -> Column:
    """A pair of hashes for each run of ``size`` words, in their order.

    Hashes of runs are made from those of runs half as long. The pair covers the run's first and last words. (As steps of one
    ``aggregate``, each array is built once. As columns built on each other they would be merged and computed many times.)
    """
    widths = [2**k for k in range(size.bit_length() - 1)]
    number = F.greatest(F.size(words) - size + 1, F.lit(0))

    def double(hashes: Column, width: Column) -> Column:
        return F.zip_with(hashes, F.slice(hashes, width + 1, F.size(hashes)), lambda a, b: F.xxhash64(a, b))

    def pairs(hashes: Column) -> Column:
        ends = F.slice(hashes, size - 2 ** len(widths) + 1, number)
        return F.zip_with(F.slice(hashes, 1, number), ends, lambda a, b: F.struct(a.alias("head"), b.alias("tail")))

    return F.aggregate(F.array(*map(F.lit, widths)).cast("array<int>"), F.transform(words, lambda word: F.xxhash64(word)), double, pairs)


def shared_runs(texts: DataFrame) -> DataFrame:
    """Which texts (``id``, ``runs``) hold the same run: ``run``, its number of texts ``n``, and each one's ``id`` and ``start``.

    Of runs that the same texts hold, one is returned.
    """
    total = texts.agg(F.sum(F.size("runs"))).first()[0] or 0
    found = texts.select("id", F.posexplode("runs").alias("start", "run")).groupBy("run", "id").agg(F.min("start").alias("start"))
    members = [F.count("*").alias("n"), F.min("id").alias("least"), *(F.bit_xor(F.xxhash64("id", F.lit(k))).alias(f"ids_{k}") for k in (0, 1))]
    groups = found.groupBy("run").agg(*members).where("n > 1").groupBy("n", "least", "ids_0", "ids_1").agg(F.min("run").alias("run"))
    return materialize(join_groups(found, materialize(groups.select("run", "n")), "run", "n", total))


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (``id``, ``other``, ...) with the sizes ``n_id`` and ``n_other`` of their ``phrases``, the number ``shared``, and a digest of
    what ``id`` lacks of the other's."""
    pairs = materialize(pairs)
    own = pairs.join(sets.withColumnRenamed("phrases", "own"), "id")
    often = pairs.groupBy("other").agg(F.count("*").alias("pairs"))
    others = often.join(sets.select(F.col("id").alias("other"), "phrases"), "other")
    both = join_groups(own, others, "other", "pairs", pairs.count())
    lacking = F.array_except("phrases", "own")
    return materialize(
        both.select(
            *pairs.columns, F.size("own").alias("n_id"), F.size("phrases").alias("n_other"),
            (F.size("phrases") - F.size(lacking)).alias("shared"), F.xxhash64(F.array_sort(lacking)).alias("lacking"),
        )
    )


def near(shared: Column, sizes: Column, percent: int) -> Column:
    """Whether two sets with ``shared`` common elements and ``sizes`` elements together are near copies."""
    return 100 * shared >= percent * (sizes - shared)


def related_pairs(members: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Related texts (``id``, ``other``, and the ``start`` in ``id`` of a run they share), enough to connect every family, and each text's family."""
    total = members.count()
    references = materialize(members.groupBy("run").agg(F.min_by("id", F.xxhash64("id")).alias("other"), F.count("*").alias("of")))
    placed = materialize(join_groups(members.select("run", "id", "start"), references, "run", "of", total))

    def related(pairs: DataFrame) -> DataFrame:
        return pairs.where(~near(F.col("shared"), F.col("n_id") + F.col("n_other"), percent)).select("id", "other", "start")

    compared = compare(placed.groupBy("id", "other").agg(F.min("start").alias("start")), sets)
    lost = (F.col("n_other") - F.col("shared")).alias("lost")
    placed = materialize(placed.join(compared.select("id", "other", "n_id", "n_other", lost, "lacking"), ["id", "other"]))
    links = related(compared)
    families = materialize(connected_components(links.select(F.col("id").alias("a"), F.col("other").alias("b"))))

    def may_differ(lost: Column, sizes: Column) -> Column:
        """Whether two texts may be no near copies if they lack up to ``lost`` phrases of their group's reference."""
        return ~near(F.greatest(F.col("n_other") - lost, F.lit(0)), sizes, percent)

    low, high = 0, FIRST_PARTNERS
    while True:
        own = placed.join(families.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
        own = materialize(own)
        lacking = F.when(F.col("id") != F.col("other"), F.col("lacking"))
        groups = own.groupBy("run").agg(
            F.count("*").alias("n"), F.max(F.when(F.col("id") == F.col("other"), F.col("component"))).alias("core"),
            F.max("lost").alias("most_lost"), F.max("n_id").alias("most"), (F.min(lacking) == F.max(lacking)).alias("alike"),
            (F.min("component") != F.max("component")).alias("split"),
        )
        groups = materialize(groups.where("split").where(F.col("n") > low))
        in_groups = join_groups(own, groups, "run", "n", total)
        lost = F.col("lost") + F.when(F.col("alike"), 0).otherwise(F.col("most_lost"))
        alone = materialize(in_groups.where("component != core").where(may_differ(lost, F.col("n_id") + F.col("most"))))
        if alone.isEmpty():
            return links, families
        # Each member has a place between 0 and 1. So groups with common members draw mostly the same ones.
        place = F.shiftrightunsigned(F.xxhash64("id", F.lit(high)), 1) / F.lit(2.0**63) * F.col("n")
        drawn = in_groups.where(place < high).select(
            "run", F.col("id").alias("partner"), F.col("component").alias("its_component"), F.col("lost").alias("its_lost"),
            F.col("lacking").alias("its_lacking"), F.col("n_id").alias("its_size"),
        )
        lost = F.col("lost") + F.when(F.col("lacking") == F.col("its_lacking"), 0).otherwise(F.col("its_lost"))
        pairs = alone.join(drawn, "run").where("component != its_component").where(may_differ(lost, F.col("n_id") + F.col("its_size")))
        found = related(compare(pairs.groupBy("id", F.col("partner").alias("other")).agg(F.min("start").alias("start")), sets))
        links = links.union(found)
        edges = families.toDF("a", "b").union(found.select("id", "other"))
        families = materialize(connected_components(edges))
        low, high = high, high * GROWTH


def passage_families(
    docs: DataFrame, key: str, text: str, size: int = 50, phrase: int = 5, percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Families of ``docs``, and a passage of each.

    Two texts are near copies if ``percent`` of the distinct runs of ``phrase`` words in either are in both. They are related if they aren't near
    copies and share a run of ``size`` words, in any case and spacing. Chains of related texts make a family.

    The first table has ``key``, ``family_id`` (the family's smallest key) and ``members`` for every text with a related one. The
    second has one row per family: ``family_id``, two related members ``first`` and ``second``, and a ``passage`` that both hold. Null and
    shorter texts, and texts that share passages with their near copies only, are in neither. Keys must be distinct integers.
    """
    # Short texts go after the words are written, and runs are written before they are counted: each text is split and hashed once.
    rows = docs.select(F.col(key).cast("long").alias("id"), words_of(text).alias("words"))
    rows = materialize(rows.withColumn("digest", F.sha2(F.array_join("words", " "), 256))).where(F.size("words") >= size)
    texts = materialize(rows.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    once = materialize(rows.join(texts.select("id"), "id", "left_semi").select("id", "words"))

    phrases = F.array_distinct(F.transform(runs_of("words", phrase), lambda run: F.xxhash64(run)))
    sets = materialize(once.select("id", phrases.alias("phrases")))
    runs = materialize(once.select("id", runs_of("words", size).alias("runs")))
    links, families = related_pairs(shared_runs(runs), sets, percent)

    grouped = materialize(texts.join(families.select(F.col("node").alias("id"), F.col("component").alias("family_id")), "id").drop("id"))
    sizes = grouped.groupBy("family_id").agg(F.sum("copies").alias("members"))
    members = join_groups(rows.select("id", "digest"), grouped, "digest", "copies", rows.count())
    members = members.join(sizes, "family_id").select(F.col("id").alias(key), "family_id", "members")

    chosen = links.join(families.toDF("id", "family_id"), "id").groupBy("family_id").agg(F.min(F.struct("id", "other", "start")).alias("link"))
    passage = F.array_join(F.slice("words", F.col("start") + 1, size), " ").alias("passage")
    passages = chosen.select("family_id", "link.*").join(once, "id").select("family_id", F.col("id").alias("first"), F.col("other").alias("second"), passage)
    return members, passages
