"""Documents whose sets of word shingles are nearly equal, by a grouped prefix join.

Two sets with a Jaccard similarity of t or more share one of their first
``n - ceil(t * n) + 1`` shingles in any fixed order. Here shingles that are
frequent somewhere come last. The join runs as follows:

1. Equal sets become one unit, and units with one prefix and one size become
   one group. Only groups enter the index of prefix shingles.
2. Each list of the index, and each group, has a head, its smallest document. A
   unit is verified against one head, the smallest that it may be similar to.
3. Lists whose units are then connected are done. In the others the pairs of
   units in different components are filtered by size and by a bitmap that
   bounds the difference of two sets, and verified.

So copies of one text cost as much as their number, not its square, and every
link between different components is found. Sets are compared as sets of 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.components import connect
from shelfwise.llm.tables import drop, keep, read
from shelfwise.llm.words import shingles, word_hashes
from shelfwise.udfs import ship_by_value

ship_by_value(__name__)

#: A shingle is frequent if one in so many documents has it.
FREQUENT = 500
BITS = ("bits0", "bits1", "bits2", "bits3")
#: A set with more shingles also gets a wide bitmap, of so many 64-bit words.
LARGE, WIDE = 200, 64
MEASURED = "doc_id bigint, n bigint, same string, alike bigint, prefix array<bigint>, wide array<bigint>, " + ", ".join(f"{b} bigint" for b in BITS)


def as_lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts), pa.int64()))


def frequent_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Shingles that are frequent in some batch of documents and overall, the rarest first.

    Their number is bounded by the mean size of a set times ``FREQUENT``. The
    order of a prefix may use any such list: it changes costs, not results.
    """

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(w, width) for w in word_hashes(t.as_py() for t in batch.column(0))]
            if sets:
                names, counts = np.unique(np.concatenate(sets), return_counts=True)
                often = counts >= max(8, len(sets) // FREQUENT)
                yield pa.RecordBatch.from_arrays([pa.array(names[often].view(np.int64)), pa.array(counts[often])], names=["s", "n"])

    total = docs.count()
    found = docs.select("text").mapInArrow(local, "s bigint, n bigint").groupBy("s").agg(F.sum("n").alias("n"))
    found = found.filter(F.col("n") * FREQUENT * 2 >= total).toArrow()
    names, counts = found["s"].to_numpy().view(np.uint64), found["n"].to_numpy()
    return names[np.lexsort((names, counts))]


def measure(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document its set's size and fingerprint, prefix, a key of prefix and size, and bitmap."""
    frequent = frequent_shingles(docs, width)
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        order = np.argsort(shared.value)
        names = shared.value[order]
        for batch in batches:
            out = []
            for words in word_hashes(t.as_py() for t in batch.column(1)):
                own = shingles(words, width)
                n = len(own)
                length = n - -(-percent * n // 100) + 1 if n else 0
                place = np.minimum(np.searchsorted(names, own), max(0, len(names) - 1))
                late = names[place] == own if len(names) else np.zeros(n, bool)
                last = own[late][np.argsort(order[place[late]])]
                prefix = np.concatenate([own[~late][:length], last])[:length]
                bitmap = np.packbits(np.bincount(own >> np.uint64(56), minlength=256).astype(np.uint8) & 1).view(np.int64)
                wide = own[: n if n > LARGE else 0] >> np.uint64(52)
                wide = np.packbits(np.bincount(wide, minlength=64 * WIDE).astype(np.uint8) & 1).view(np.int64)[: WIDE * (n > LARGE)]
                alike = xxhash.xxh3_64_intdigest(np.append(prefix, np.uint64(n)).tobytes())
                out.append((n, xxhash.xxh3_128_hexdigest(own.tobytes()), np.uint64(alike).astype(np.int64), prefix.view(np.int64), wide, *bitmap))
            if out:
                n, same, alike, prefix, wide, *bits = zip(*out)
                columns = [pa.array(n, pa.int64()), pa.array(same), pa.array(alike, pa.int64()), as_lists(prefix), as_lists(wide), *(pa.array(b, pa.int64()) for b in bits)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n", "same", "alike", "prefix", "wide", *BITS])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(rows, MEASURED)


def _possible(a: str, b: str, percent: int) -> Column:
    """Whether sizes and bitmaps allow two sets to be similar. A bitmap holds the parities of 256 parts of a set."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    apart = sum((F.bit_count(F.col(f"{a}.{x}").bitwiseXOR(F.col(f"{b}.{x}"))) for x in BITS[1:]), F.bit_count(F.col(f"{a}.{BITS[0]}").bitwiseXOR(F.col(f"{b}.{BITS[0]}"))))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * apart <= (100 - percent) * (n + m))


def filter_large(pairs: DataFrame, units: DataFrame, percent: int) -> DataFrame:
    """Drop the pairs (a, b) of large sets whose wide bitmaps differ too much."""
    large = units.filter(F.size("wide") > 0).dropDuplicates(["unit"])
    for x in "ab":
        side = large.select(F.col("unit").alias(x), F.col("n").alias(f"n_{x}"), F.col("wide").alias(f"wide_{x}"))
        pairs = pairs.join(side, x, "left")
    differ = F.zip_with("wide_a", "wide_b", lambda v, w: F.bit_count(v.bitwiseXOR(w)))
    apart = F.aggregate(differ, F.lit(0), lambda total, x: total + x)
    possible = (100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
    return pairs.filter(F.coalesce(possible, F.lit(True))).select("a", "b")


def marked_ids(ids: DataFrame, documents: int) -> bytes:
    """A bitmap of the last bits of ids, about 8 bits for each document and 64 MB at most.

    It spares most documents without a pair the way through a shuffle. A full
    bitmap lets more of them through, and the join drops them.
    """
    bits = 1 << min(29, max(15, (8 * documents).bit_length()))
    place = F.col("id").bitwiseAND(F.lit(bits - 1))
    cells = ids.select((place / F.lit(32768)).cast("bigint").alias("cell"), place.alias("place"))
    cells = cells.groupBy("cell").agg(F.bitmap_construct_agg(F.col("place") % 32768).alias("bitmap"))
    marks = bytearray(bits // 8)
    for row in cells.collect():
        marks[row.cell * 4096 : (row.cell + 1) * 4096] = row.bitmap
    return bytes(marks)


def verify(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of documents whose sets are similar, with the sets made anew from their texts."""

    pairs = keep(pairs, "jaccard_pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    shared = docs.sparkSession.sparkContext.broadcast(marked_ids(wanted, docs.count()))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            at = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64) & (8 * len(bits) - 1)
            batch = batch.filter(pa.array(bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1))
            own = [shingles(w, width).view(np.int64) for w in word_hashes(t.as_py() for t in batch.column(1))]
            if own:
                yield pa.RecordBatch.from_arrays([batch.column(0), as_lists(own)], names=["id", "own"])

    texts = docs.select(F.col("doc_id").cast("bigint"), "text").filter("doc_id is not null")
    found = keep(texts.mapInArrow(sets, "id bigint, own array<bigint>"), "jaccard_sets")
    left, right = (found.select(F.col("id").alias(x), F.col("own").alias(f"own_{x}")) for x in "ab")
    both = F.size(F.array_intersect("own_a", "own_b"))
    close = 100 * both >= percent * (F.size("own_a") + F.size("own_b") - both)
    links = keep(pairs.join(left, "a").join(right, "b").filter(close).select("a", "b"), "jaccard_links", instead_of=found)
    drop(pairs)
    return links


def join_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, the size of its set (``n_shingles``) and ``component_id``, one row per row of ``docs``.

    ``docs`` (doc_id, text) is read several times and should be a stored table.
    Two documents link if the Jaccard similarity of their sets is ``percent`` or
    more; a component is named by its smallest id. A text without words links
    with nothing, nor does a row without an id. Rows with one id are one
    document, whose links are those of all its texts.
    """
    docs = docs.select("doc_id", "text")
    measured = keep(measure(docs, width, percent), "jaccard_measured")
    usable = measured.filter("n > 0 and doc_id is not null")
    first = usable.groupBy("same").agg(F.min("doc_id").alias("doc_id"))
    units = usable.join(first, ["same", "doc_id"]).dropDuplicates(["same"])
    groups = usable.groupBy("alike").agg(F.min("doc_id").alias("group"))
    units = keep(units.join(groups, "alike").select("group", F.col("doc_id").alias("unit"), "same", "n", "prefix", "wide", *BITS), "jaccard_units")
    sized = units.select("unit", "group", "n", *BITS)

    # dealt once, both for the heads and for the lists
    index = units.filter("unit = group").select("group", F.explode("prefix").alias("shingle")).repartition("shingle")
    heads = index.groupBy("shingle").agg(F.min("group").alias("head"), F.count("*").alias("_k")).filter("_k > 1")
    lists = keep(index.join(heads, "shingle").select("shingle", "group", "head"), "jaccard_lists")
    # a group of several units is a list, too
    several = units.filter("unit != group").select(F.col("group").alias("shingle"), "group", F.col("group").alias("head")).distinct()
    lists = lists.unionByName(several)
    pairs = sized.alias("y").join(lists.select("head", "group").distinct(), "group").join(sized.alias("x"), F.col("head") == F.col("x.unit"))
    pairs = pairs.filter((F.col("x.unit") < F.col("y.unit")) & _possible("x", "y", percent))
    pairs = filter_large(pairs.select(F.col("x.unit").alias("a"), F.col("y.unit").alias("b")).distinct(), units, percent)
    pairs = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    near = verify(docs, pairs, width, percent)

    parts = connect(near)
    sized = sized.join(parts, sized.unit == parts.node, "left").withColumn("part", F.coalesce("component", "unit")).drop("node", "component")
    sized = keep(sized, "jaccard_parts")
    by_group = sized.groupBy("group").agg(F.min("part").alias("_low"), F.max("part").alias("_high"))
    mixed = lists.join(by_group, "group").groupBy("shingle").agg(F.min("_low").alias("_low"), F.max("_high").alias("_high"))
    rest = lists.join(mixed.filter("_low != _high"), "shingle").select("shingle", "group").join(sized, "group")
    rest = keep(rest, "jaccard_rest")
    apart = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.unit") < F.col("y.unit")) & (F.col("x.part") != F.col("y.part"))
    pairs = rest.alias("x").join(rest.alias("y"), apart & _possible("x", "y", percent))
    pairs = pairs.select(F.col("x.unit").alias("a"), F.col("y.unit").alias("b")).distinct()
    far = verify(docs, filter_large(pairs, units, percent), width, percent)

    parts = connect(near.unionByName(far))
    named = first.join(parts, first.doc_id == parts.node, "left").select("same", F.coalesce("component", "doc_id").alias("component_id"))
    linked = measured.filter("n > 0 and doc_id is not null").join(named, "same")
    alone = measured.filter("n = 0 or doc_id is null").withColumn("component_id", F.col("doc_id"))
    columns = ("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return linked.select(*columns).unionByName(alone.select(*columns))


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their 3-word shingles."""
    return join_similar(read(spark, data_dir, "documents", "doc_id", "text"), width=3, percent=90)
