"""Near-duplicate documents: MinHash candidates, confirmed on whole shingle sets.

One hash per shingle serves all bins of a signature (one-permutation hashing). An
empty bin takes the value of the first filled bin in an order of its own, the same
for every document (optimal densification), so short texts keep usable signatures.
Bands of bins become buckets. Within a bucket every document is linked to two hubs
only, so candidate pairs grow with the documents and not with the square of a bucket.
One hub is the document that shares most buckets with others: changed copies of one text
are often too unlike each other, yet all close to that text. The other is any document,
a different one in every bucket.

Where the members of a bucket still belong to several groups after that, they are dealt anew
by two of their buckets at a time. Documents that are really alike share many such pairs of
buckets, and each of them has few members, so that one of the two is a hub in some of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.components import connected_components
from logtally.llm.tables import lists, prefer_small_batches, stored
from logtally.llm.words import SpanHasher, find_words, mix, shingles, text_runs
from logtally.shipping import ship_by_value

ship_by_value(__name__)


def shingle_sets(texts: pa.Array, length: int, hasher: SpanHasher) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every text, in order."""
    for run in text_runs(texts):
        words = find_words(run)
        hashes = hasher(run.data, words.starts, words.ends)
        for low, high in zip(words.rows[:-1], words.rows[1:], strict=True):
            yield shingles(hashes[low:high], length)


def shingle_sets_of_runs(texts: pa.Array, length: int, hasher: SpanHasher) -> Iterator[np.ndarray]:
    """``shingle_sets``, with one computation for equal texts that follow each other."""
    runs = pc.run_end_encode(texts)
    lengths = np.diff(runs.run_ends.to_numpy(), prepend=0)
    return chain.from_iterable(map(repeat, shingle_sets(runs.values, length, hasher), lengths.tolist()))


class Signatures:
    """Band keys of shingle sets."""

    def __init__(self, bands: int, rows: int):
        bins = bands * rows
        self.bands, self.rows = bands, rows
        self.edges = (np.arange(bins, dtype=np.uint64) * np.uint64((1 << 64) // bins))
        self.fallback = np.argsort(mix(np.arange(bins * bins)).reshape(bins, bins), axis=1)

    def band_keys(self, shingle_set: np.ndarray) -> np.ndarray:
        first = np.searchsorted(shingle_set, self.edges)
        filled = first < np.append(first[1:], len(shingle_set))
        order = self.fallback[~filled]
        source = np.arange(len(filled))
        source[~filled] = order[np.arange(len(order)), filled[order].argmax(axis=1)]
        values = shingle_set[first[source]].reshape(self.bands, self.rows)
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            keys = mix(keys ^ values[:, row])
        return keys


def _sketches(length: int, bands: int, rows: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, signatures = SpanHasher(), Signatures(bands, rows)
        for batch in batches:
            counts, prints, keys, has = [], [], [], []
            for one in shingle_sets(batch.column(1), length, hasher):
                counts.append(len(one))
                prints.append((one.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(one))))
                has.append(bands if len(one) else 0)
                if len(one):
                    keys.append(signatures.band_keys(one))
            prints = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
            keys = np.concatenate([*keys, np.empty(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(prints[:, 0].copy()),
                 pa.array(prints[:, 1].copy()), lists(keys, has)], ["id", "n_shingles", "sum", "xor", "keys"])
    return sketch


def _confirm(length: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            linked = []
            for a, b in zip(shingle_sets_of_runs(batch.column(2), length, hasher),
                            shingle_sets_of_runs(batch.column(3), length, hasher), strict=True):
                shared = len(a) + len(b) - len(np.unique(np.concatenate([a, b])))
                linked.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return confirm


SMALL = 4
"""Two hubs compare nearly all pairs of a bucket with so many members."""


def shared_buckets(members: DataFrame, name: str) -> DataFrame:
    """Members of buckets that hold more than one, with the bucket's ``size``."""
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    return stored(members.join(sizes, "key"), name)


def hub_pairs(buckets: DataFrame, percent: int, group: str | None = None) -> DataFrame:
    """Pairs ``a < b`` of each member and its bucket's hubs that may be alike by their sizes.

    ``hub`` tells which of the two is the hub; if each is the other's hub, it is the lower one.
    With a column ``group``, there are eight hubs by chance, and only pairs of different groups are given.
    """
    own = F.col(group or "id")
    member = F.struct(F.col("id").alias("hub"), F.col("n_shingles").alias("n_hub"), own.alias("hub_group"))
    ranks = [F.xxhash64("key", "id", F.lit(turn)) for turn in range(8 if group else 1)]
    if group is None:
        buckets = buckets.join(buckets.groupBy("id").agg(F.sum("size").alias("met")), "id")
        ranks.append(F.struct("met", ranks[0]))
    hubs = buckets.groupBy("key").agg(F.array(*[F.max_by(member, rank) for rank in ranks]).alias("hubs"))
    return buckets.select("id", "n_shingles", "key", own.alias("own_group")).join(hubs, "key").select(
        "id", "n_shingles", "own_group", F.inline("hubs")).where(
        (F.col("own_group") != F.col("hub_group"))
        & (100 * F.least("n_shingles", "n_hub") >= percent * F.greatest("n_shingles", "n_hub"))).select(
        F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"), "hub").groupBy("a", "b").agg(F.min("hub").alias("hub"))


def _alike(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets overlap enough.

    A hub can be in very many pairs, any other member in few. So pairs get the hub's text first and are
    then dealt out by the member, which spreads the comparisons with one hub over all tasks.
    """
    member = F.when(F.col("hub") == F.col("a"), F.col("b")).otherwise(F.col("a"))
    return (pairs.select("hub", member.alias("member"))
            .join(texts.toDF("hub", "hub_text"), "hub").join(texts.toDF("member", "member_text"), "member")
            .select("hub", "member", "hub_text", "member_text").mapInArrow(_confirm(shingle, percent), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                    percent: int = 75, bands: int = 32, rows: int = 4) -> DataFrame:
    """Groups of documents whose shingle sets overlap by at least ``percent`` percent.

    Returns ``(doc_id, n_shingles, component_id, kept)``, one row per input row:
    the size of the row's set of distinct ``shingle``-word shingles, the lowest id
    reachable over links, and whether the row's own id is that lowest one. Words are
    separated by ASCII white space and compared with A-Z in lower case; a text with
    fewer words is one shingle. Texts that are null or without words are linked with
    nothing. Rows with a null id are linked with nothing, have a null component and are
    kept. Rows that repeat an id share its component.

    A pair just at the threshold shares no bucket with a chance below one in 100,000 with
    the default bands; every candidate is confirmed on the whole sets.
    """
    prefer_small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(texts.mapInArrow(
        _sketches(shingle, bands, rows),
        "id long, n_shingles long, sum long, xor long, keys array<long>"), "sketches")

    known = sketches.where("id IS NOT NULL AND n_shingles > 0")
    same = ["n_shingles", "sum", "xor"]
    firsts = known.groupBy(*same).agg(F.min(F.struct("id", "keys")).alias("first")).select(*same, "first.*")
    copies = known.join(firsts.select(*same, F.col("id").alias("first")), same).select("id", "first").where("id <> first")
    buckets = shared_buckets(firsts.select("id", "n_shingles", F.explode("keys").alias("key")), "buckets")
    pairs = stored(hub_pairs(buckets, percent), "pairs")
    found = connected_components(_alike(pairs, texts, shingle, percent).union(copies))

    groups = found.withColumnRenamed("node", "id")
    grouped = buckets.where(f"size > {SMALL}").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    members = grouped.join(mixed.select("key"), "key").groupBy("id", "n_shingles", "component").agg(
        F.array_sort(F.collect_set("key")).alias("keys"))
    two = F.expr("flatten(transform(keys, (a, i) -> transform(slice(keys, i + 2, size(keys)), b -> xxhash64(a, b))))")
    finer = shared_buckets(members.select("id", "n_shingles", "component", F.explode(two).alias("key")), "finer-buckets")
    apart = stored(hub_pairs(finer, percent, "component").join(pairs, ["a", "b"], "left_anti"), "pairs")
    found = connected_components(found.union(_alike(apart, texts, shingle, percent)))
    return sketches.join(found, sketches["id"] == found["node"], "left").select(
        sketches["id"].alias("doc_id"), "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.col("component").isNull().alias("kept"))
