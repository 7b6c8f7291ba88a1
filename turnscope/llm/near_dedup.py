"""Near-duplicate documents by MinHash.

A document is the set of its word shingles. One permutation hashing takes all minima of a set in one pass: the
hash range is cut into bins, and each bin keeps its smallest value. An empty bin borrows from a filled one
chosen by a hash of the bin and the attempt (optimal densification), so short texts keep
independent minima. Bands of minima form buckets. Documents with equal sets are one node from the
start.

Within a bucket, one node is the hub, and only it is compared with the others, so a large bucket never yields all its pairs. Two texts
that are linked with the hub are in one group anyway. A text that isn't linked with the hub can only be linked with one
that differs from the hub in some of the same shingles: without those, no text is closer to it than the hub itself. So further
pairs are sought by shared differences, and every link is confirmed on the full sets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnscope.functions.shipping import ship_module
from turnscope.llm.byte_bpe import small_batches
from turnscope.llm.words import mix, shingle_sets
from turnscope.operators.graph import connected_components
from turnscope.operators.materialize import materialize

SPACE = re.compile(rb"[\x20\x09-\x0d]")
#: 42 bands of 6 minima find a pair of similarity 0.8 with probability 0.99999.
BANDS, ROWS = 42, 6
#: Texts up to so many times the distance of a link from a hub are settled with it. Their partners lie within one such distance more.
SETTLED = 1.5
#: Among texts far from their hubs, every text is a hub in buckets of up to this many.
SMALL_BUCKET = 8
#: Each round takes so many times the hubs of the one before. Every round reads the compared texts anew.
MORE_HUBS = 64
#: Bytes of text whose shingles are taken at once. They need about 35 times the memory.
PIECE = 1_000_000


def signatures(found: np.ndarray, ends: np.ndarray, bins: int) -> np.ndarray:
    """Minima of every set (a row each) by one permutation hashing with optimal densification.

    Sets are sorted, and a value's bin is its place in the hash range, so the first value of a bin is its minimum.
    Rows of empty sets stay 0.
    """
    counts = np.diff(ends)
    owner = np.repeat(np.arange(len(counts)), counts)
    cell = owner * bins + ((found >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    out = np.zeros(len(counts) * bins, dtype=np.uint64)
    filled = np.zeros(len(out), dtype=bool)
    out[cell[first]], filled[cell[first]] = found[first], True
    empty = np.flatnonzero(~filled & np.repeat(counts > 0, bins))
    attempt = 0
    while len(empty):
        attempt += 1
        bin_ = empty % bins
        lender = empty - bin_ + (mix(bin_.astype(np.uint64) * np.uint64(1 << 32) + np.uint64(attempt)) % np.uint64(bins)).astype(np.int64)
        lends = filled[lender]
        out[empty[lends]] = out[lender[lends]]
        empty = empty[~lends]
    return out.reshape(len(counts), bins)


def band_keys(minima: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One bucket key per row and band."""
    parts = minima.reshape(len(minima), bands, rows)
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(minima), 1))
    for k in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys.view(np.int64)


def sets_of(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`shingle_sets`. A very long text is taken in pieces that share ``size`` - 1 words."""
    if len(texts) != 1 or texts.nbytes <= 2 * PIECE:
        return shingle_sets(texts, size)
    data = texts[0].as_py().encode()
    found, begin, end = np.zeros(0, np.uint64), 0, 0
    while end < len(data):
        gap = SPACE.search(data, max(end, begin) + PIECE)
        end = gap.start() if gap else len(data)
        words = data[begin:end].rsplit(None, size)
        if len(words) <= size and begin == 0 and end == len(data):
            return shingle_sets(texts, size)
        if len(words) > size:
            found = np.union1d(found, shingle_sets(pa.array([data[begin:end].decode()], pa.large_string()), size)[0])
            begin += len(data[begin:end].rsplit(None, size - 1)[0]) if size > 1 else end - begin
    return found, np.array([0, len(found)])


def sketch(docs: DataFrame, size: int, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Per row of ``docs`` (``id``, ``content``): ``n_shingles``, a 128-bit ``set_key`` (null for an empty set) and ``buckets``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1, PIECE):
            found, ends = sets_of(batch.column(1), size)
            keys = band_keys(signatures(found, ends, bands * rows), bands, rows)
            sums = np.zeros((2, len(found) + 1), dtype=np.uint64)
            np.cumsum(mix(found), out=sums[0, 1:])
            np.cumsum(mix(found * np.uint64(3)), out=sums[1, 1:])
            whole = np.ascontiguousarray((sums[:, ends[1:]] - sums[:, ends[:-1]]).T)
            counts = np.diff(ends)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts),
                    pa.array([row.tobytes() if n else None for row, n in zip(whole, counts, strict=True)], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * bands), pa.array(keys.reshape(-1))),
                ],
                ["id", "n_shingles", "set_key", "buckets"],
            )

    return docs.mapInArrow(run, "id long, n_shingles long, set_key binary, buckets array<long>")


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """The distinct shingles of every row of ``docs`` (``id``, ``content``), as an array of 64-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1, PIECE):
            found, ends = sets_of(batch.column(1), size)
            rows = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), rows], ["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles array<long>")


def by_hash(key: str) -> Column:
    return F.xxhash64(F.lit(0), key)


def hub_pairs(members: DataFrame) -> DataFrame:
    """The hub of every bucket of ``members`` (``bucket``, ``id``) with each other member, in every bucket that both share.

    The hub is the member that meets most others over all its buckets. That is the text from which the others were made, or one close to it, so
    most links are links with the hub. Buckets with the same members tend to share it.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(members.join(sizes, "bucket"))
    met = members.groupBy("id").agg(F.sum("n").alias("met"))
    hubs = members.join(met, "id").groupBy("bucket").agg(F.max_by("id", F.struct("met", by_hash("id"))).alias("hub"))
    return members.join(hubs, "bucket").where("id != hub").select("bucket", "hub", "id")


def compare(docs: DataFrame, pairs: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """``pairs`` (``a``, ``b``) with the size of both full sets and how much they share (``n_a``, ``n_b``, ``shared``), and the sets."""
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    # The ids grow with the corpus, so they are never broadcast, however few they are.
    sets = materialize(full_sets(docs.join(ids.hint("merge"), "id", "left_semi"), size))
    both = pairs.join(sets.toDF("a", "one"), "a").join(sets.toDF("b", "two"), "b")
    counts = both.select("a", "b", F.size("one").alias("n_a"), F.size("two").alias("n_b"), F.size(F.array_intersect("one", "two")).alias("shared"))
    return materialize(counts), sets


def is_linked(percent: int) -> Column:
    return 100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))


def within(distance: float) -> Column:
    """Whether the sets' Jaccard distance is at most ``distance``."""
    return F.col("shared") >= (1 - distance) * (F.col("n_a") + F.col("n_b") - F.col("shared"))


def pairs_by_differences(near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that may be linked although one of them isn't linked with their hub.

    ``near`` has hubs (``a``) and the texts near them (``b``) with the counts of :func:`compare`. Let a text lack D of the hub's H
    shingles and add A others, and let its cost be 100 D + percent A. It is linked with the hub if that is at most
    (100 - percent) H. Two texts that share S of their differences are linked if (100 + percent) S is at least the sum of their costs, less
    (100 - percent) H. So texts need many differences in common, and in any fixed order one of these is among the first few of both.
    The rarest come first in that order, so that few texts meet. Where two texts meet in their first common difference, they can only share
    those that follow it in both, which rules out most pairs before their full sets are read.
    """
    split = near.groupBy("a").agg(F.count("*").alias("n"), F.count_if(~is_linked(percent)).alias("apart")).where("n > 1 and apart > 0")
    groups = near.join(split.select("a"), "a", "left_semi")
    lacks, adds = F.col("n_a") - F.col("shared"), F.col("n_b") - F.col("shared")
    # What the cost leaves over once the hub's allowance is used up; above 0 for texts that aren't linked with it.
    cost = (100 * lacks + percent * adds).cast("long")
    over = cost - (100 - percent) * F.col("n_a")
    one, two = sets.toDF("a", "one"), sets.toDF("b", "two")
    differences = F.concat(F.array_except("two", "one"), F.array_except("one", "two"))
    groups = groups.select("a", "b", cost.alias("cost"), over.alias("over")).join(one, "a").join(two, "b")
    groups = materialize(groups.select("a", "b", "cost", "over", F.explode(differences).alias("difference")))
    texts = groups.groupBy("a", "difference").agg(F.count("*").alias("texts"))
    ranked = groups.join(texts, ["a", "difference"]).groupBy("a", "b", "cost", "over")
    groups = ranked.agg(F.array_sort(F.collect_list(F.struct("texts", "difference")))["difference"].alias("differences"))
    groups = materialize(groups.withColumn("n", F.size("differences")))

    def first(rows: DataFrame, shared: Column, name: str) -> DataFrame:
        """The differences of which one must be among the ``shared`` that a partner has too."""
        length = F.greatest(F.lit(0), F.col("n") - shared.cast("int") + 1)
        rows = rows.select("a", "b", "cost", "over", "n", F.posexplode(F.slice("differences", F.lit(1), length)).alias("place", "difference"))
        return rows.select("a", "difference", F.struct("b", "cost", "over", (F.col("n") - F.col("place")).alias("left")).alias(name))

    # The partner isn't linked with the hub, so more than the own cost must be shared. In turn, a partner costs at least percent a difference.
    every = first(groups, F.floor(F.col("cost") / (100 + percent)) + 1, "x")
    apart = first(groups.where("over > 0"), F.ceil(F.col("over") / 100), "y")
    enough = (100 + percent) * F.least("x.left", "y.left") >= F.col("x.cost") + F.col("y.over")
    found = every.join(apart, ["a", "difference"]).where(enough & (F.col("x.b") != F.col("y.b")))
    return found.select(F.least("x.b", "y.b").alias("a"), F.greatest("x.b", "y.b").alias("b")).distinct()


def open_buckets(nodes: DataFrame) -> DataFrame:
    """Buckets whose members (``bucket``, ``id``, ``component``) aren't all in one component."""
    return (
        nodes.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.min(by_hash("id")).alias("first"), F.min("component").alias("c0"), F.max("component").alias("c1"))
        .where("c0 != c1")
    )


def candidate_pairs(nodes: DataFrame, hubs: int) -> DataFrame:
    """Pairs to compare (``a`` < ``b``) from bucket members (``bucket``, ``id``, ``component``, ``beyond``).

    The hubs of a bucket are about its first ``hubs`` nodes by a hash, in small buckets all
    nodes. Each hub is paired with the members of other components, if one of the two is ``beyond`` the
    reach of the search by differences, and nothing else is paired.
    """
    order = by_hash("id")
    # Hashes are spread evenly over 2**64 values, so this bound takes the wanted share of n nodes.
    bound = F.when(F.col("n") <= max(hubs, SMALL_BUCKET), F.lit(2.0**63)).otherwise(
        F.lit((hubs - 1) * 2.0**64) / F.col("n") - F.lit(2.0**63)
    )
    live = nodes.join(open_buckets(nodes).select("bucket", "first", bound.alias("bound")), "bucket")
    hubs = live.where((order == F.col("first")) | (order.cast("double") <= F.col("bound")))
    hubs = hubs.select("bucket", F.col("id").alias("hub"), F.col("component").alias("hub_component"), F.col("beyond").alias("hub_beyond"))
    return (
        nodes.join(hubs, "bucket")
        .where("component != hub_component and (beyond or hub_beyond)")
        .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
        .distinct()
    )


def join_members(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame | None:
    """The component of every node of ``members`` (``bucket``, ``id``) that is linked with another: ``node``, ``component``."""
    stars = materialize(hub_pairs(members))
    if stars.isEmpty():
        return None
    compared, sets = compare(docs, stars.select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct(), size)
    reach = 1 - percent / 100
    near = compared.where(within((SETTLED + 1) * reach))
    more = materialize(pairs_by_differences(near, sets, percent))
    links = compared.where(is_linked(percent)).select("a", "b")
    if not more.isEmpty():
        links = links.union(compare(docs, more, size)[0].where(is_linked(percent)).select("a", "b"))
    labels = materialize(connected_components(links))

    # Texts far from a bucket's hub may still be linked with each other. Where both were near enough for the search by differences, that is settled.
    far = compared.where(~within(SETTLED * reach)).select(F.col("a").alias("hub"), F.col("b").alias("id"), (~within((SETTLED + 1) * reach)).alias("beyond"))
    members = stars.join(far, ["hub", "id"]).select("bucket", "id", "beyond")
    shared = members.groupBy("bucket").agg(F.count("*").alias("n"), F.bool_or("beyond").alias("open")).where("n > 1 and open")
    members = materialize(members.join(shared.select("bucket"), "bucket"))
    done, hubs = None, SMALL_BUCKET
    while not members.isEmpty():
        nodes = members.join(labels, members["id"] == labels["node"], "left").select("bucket", "id", "beyond", F.coalesce("component", "id").alias("component"))
        pairs = candidate_pairs(nodes, hubs)
        pairs = materialize(pairs if done is None else pairs.join(done, ["a", "b"], "left_anti"))
        if not pairs.isEmpty():
            found = compare(docs, pairs, size)[0].where(is_linked(percent)).select("a", "b")
            if not found.isEmpty():
                # A component's smallest node stands for its links so far.
                labels = materialize(connected_components(labels.select(F.col("node").alias("a"), F.col("component").alias("b")).union(found)))
            done = pairs if done is None else materialize(done.union(pairs))
        # Buckets whose nodes all were hubs are settled. Larger ones get more hubs each round, until
        # all their nodes are in one component or compared.
        if open_buckets(nodes).where(F.col("n") > hubs).isEmpty():
            break
        hubs *= MORE_HUBS
    return labels


def near_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """For every row of ``docs``: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked when their sets of ``size``-word shingles (A-Z in lower case) share at least
    ``percent`` of their union. ``component_id`` is the smallest key reachable over links, and that row is
    kept. Texts without words (null, empty or only white space) are linked with nothing. Keys must be
    distinct integers. An empty table gives no rows.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("content"))
    sketches = materialize(sketch(docs, size, bands, rows))
    sets = materialize(sketches.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("node")))
    members = sketches.join(sets.select(F.col("node").alias("id")), "id", "left_semi")
    members = members.select("id", F.explode(F.array_distinct("buckets")).alias("bucket"))
    labels = join_members(docs, members, size, percent)
    found = sets if labels is None else sets.join(labels, "node", "left")
    component = F.col("node") if labels is None else F.coalesce("component", "node")
    return (
        sketches.join(found.select("set_key", component.alias("least")), "set_key", "left")
        .select(F.col("id").alias(key), "n_shingles", F.coalesce("least", "id").alias("component_id"))
        .withColumn("kept", F.col(key) == F.col("component_id"))
    )


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of every group of near-duplicates: the one with the smallest ``key``."""
    kept = near_groups(docs, key, text, size, percent).where("kept").select(F.col(key).alias("_kept_id"))
    return docs.join(kept, docs[key] == kept["_kept_id"], "left_semi")


ship_module(__name__)
