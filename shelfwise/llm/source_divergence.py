"""How the words of a source differ from its language and from other sources.

A term's share in a group of documents is an integer of parts per billion, with
one occurrence added to every term. The divergence of a share p from a share q is
``(p - q)^2 / q``, rounded down.

Terms are ranked through cells. All terms with one count in the source and one in
the language form a cell, whose divergence is worked out once. Cells of equal
divergence are merged, the numbers of their terms are added up from the largest
divergence on, and only cells that begin within the wanted ranks are expanded into
terms. Sources are compared with one another in the same manner: terms with equal
counts in all sources of a language are one cell.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfwise.llm.tables import keep, read
from shelfwise.udfs import ship_by_value

ship_by_value(__name__)

#: Maps A-Z to a-z, keeps a-z and all bytes beyond ASCII, and turns the rest into blanks.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: A task sends its counts on when it holds this many.
HELD_COUNTS = 300_000
#: Terms of a language whose counts in all its sources are compared at a time, on average.
TERMS_PER_BLOCK = 20_000
#: Counts in a matrix that is worked on at once.
MATRIX = 1 << 20


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences (``n``) and documents (``docs``) of each term by lang and source, in parts that are still to be added up."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, within = defaultdict(Counter), defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), total in found.items():
                terms, documents = list(total), within[lang, source]
                columns = [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()), pa.array(terms, pa.binary()).cast(pa.string())]
                columns += [pa.array(list(total.values()), pa.int64()), pa.array([documents[t] for t in terms], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])
            found.clear()
            within.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                terms = text.as_py().encode().translate(TERM_BYTES).split()
                total = found[lang, source]
                held -= len(total)
                total.update(terms)
                within[lang, source].update(set(terms))
                held += len(total)
                if held >= HELD_COUNTS:
                    yield from flush()
                    held = 0
        yield from flush()

    return docs.mapInArrow(counts, "lang string, source string, term string, n bigint, docs bigint")


def share(count: Column, size: Column, terms: Column) -> Column:
    """1 + floor(10^9 * (count + 1) / (size + terms)), by long division in two steps that stay within 64 bits."""
    first, whole = (count + 1) * 100_000, size + terms
    return 1 + F.call_function("div", first, whole) * 10_000 + F.call_function("div", (first % whole) * 10_000, whole)


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def kept_terms(counts: DataFrame, least_docs: int) -> DataFrame:
    """Per lang, term and source its occurrences ``n``, with those in the whole lang (``total``).

    Keeps the terms in at least ``least_docs`` documents of the lang; ``first``
    marks one row of each term.
    """
    same = W.partitionBy("lang", "term")
    added = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    added = added.withColumns({
        "total": F.sum("n").over(same), "docs": F.sum("docs").over(same), "first": F.col("source") == F.min("source").over(same)
    })
    return added.filter(F.col("docs") >= least_docs).drop("docs")


def group_sizes(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """One row for each lang and source that occurs: occurrences of kept terms in both (``size``), in the lang, and the lang's terms."""
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("size"), F.count_if("first").alias("terms"))
    langs = sizes.groupBy("lang").agg(F.sum("size").alias("lang_size"), F.sum("terms").alias("terms"))
    sizes = docs.select("lang", "source").distinct().join(sizes.drop("terms"), ["lang", "source"], "left").join(langs, "lang", "left")
    return sizes.fillna(0, ["size", "lang_size", "terms"])


def rank_terms(kept: DataFrame, groups: DataFrame, most: int) -> DataFrame:
    """The ``most`` terms of each lang and source that are commoner there than in the lang, by divergence."""
    group = ["lang", "source"]
    cell = [*group, "n", "total"]
    cells = kept.groupBy(*cell).agg(F.count("*").alias("m")).join(groups, group)
    cells = cells.withColumns({"p": share(F.col("n"), F.col("size"), F.col("terms")), "q": share(F.col("total"), F.col("lang_size"), F.col("terms"))})
    cells = cells.filter("p > q").select(*cell, "m", divergence(F.col("p"), F.col("q")).alias("value"))
    cells = keep(cells, "divergence_cells")
    # every merged cell has a term at least, so only the first ones of each group can matter
    falling = W.partitionBy(*group).orderBy(F.desc("value"))
    merged = cells.groupBy(*group, "value").agg(F.sum("m").alias("m"))
    merged = merged.withColumn("place", F.row_number().over(falling)).filter(F.col("place") <= most)
    before = F.sum("m").over(falling.rowsBetween(W.unboundedPreceding, -1))
    wanted = merged.withColumn("before", F.coalesce(before, F.lit(0))).filter(F.col("before") < most).select(*group, "value")
    terms = kept.join(cells.join(wanted, [*group, "value"]).select(*cell, "value"), cell)
    rank = F.row_number().over(W.partitionBy(*group).orderBy(F.desc("value"), "term"))
    return terms.select(*group, F.col("term").alias("item"), "value", rank.alias("rank")).filter(F.col("rank") <= most)


def compare_sources(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Each source of a lang against every other one, by the sum of divergences over all terms of the lang."""
    blocks = F.call_function("div", F.col("terms"), F.lit(TERMS_PER_BLOCK)) + 1
    sized = groups.select("lang", "source", "size", "terms", blocks.alias("blocks"))
    placed = kept.join(sized, ["lang", "source"]).withColumn("block", F.pmod(F.xxhash64("term"), "blocks"))
    # every block knows every source, also those without any of its terms
    everywhere = sized.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    everywhere = everywhere.withColumns({"term": F.lit(None).cast("string"), "n": F.lit(0).cast("bigint")})
    columns = ["lang", "block", "source", "size", "terms", "term", "n"]

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        sources = rows["source"].combine_chunks().dictionary_encode()
        terms = rows["term"].combine_chunks().dictionary_encode()
        source, size = sources.indices.to_numpy(), np.zeros(len(sources.dictionary), np.int64)
        size[source] = rows["size"].to_numpy()
        real = terms.indices.is_valid().to_numpy(zero_copy_only=False)
        term, source, n = terms.indices.drop_null().to_numpy(), source[real], rows["n"].to_numpy()[real]
        order = np.argsort(term, kind="stable")
        term, source, n = term[order], source[order], n[order]
        whole = (size + rows["terms"][0].as_py())[:, None]
        total, step = np.zeros((len(size), len(size)), np.int64), max(1, MATRIX // len(size))
        for start in range(0, len(terms.dictionary), step):
            here = slice(*np.searchsorted(term, [start, start + step]))
            counts = np.zeros((min(step, len(terms.dictionary) - start), len(size)), np.int64)
            counts[term[here] - start, source[here]] = n[here]
            cells, times = np.unique(counts, axis=0, return_counts=True)
            first = (cells.T + 1) * 100_000
            p = 1 + first // whole * 10_000 + first % whole * 10_000 // whole
            for i, own in enumerate(p):
                total[i] += ((own - p) ** 2 // p) @ times
        one, other = np.nonzero(~np.eye(len(size), dtype=bool))
        names = sources.dictionary
        return pa.table({"lang": pa.array([key[0].as_py()] * len(one), pa.string()), "source": names.take(pa.array(one)), "item": names.take(pa.array(other)), "value": total[one, other]})

    parts = placed.select(*columns).unionByName(everywhere.select(*columns)).groupBy("lang", "block")
    sums = parts.applyInArrow(compare, "lang string, source string, item string, value bigint")
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(W.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return sums.withColumn("rank", rank)


def audit_sources(docs: DataFrame, least_docs: int = 3, most: int = 200) -> DataFrame:
    """What sets each source of ``docs`` (lang, source, text) apart: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` ranks all other sources of the lang, part ``term`` the first
    ``most`` terms that are commoner in the source than in its lang. Terms are
    runs of letters and characters beyond ASCII, with A-Z lower-cased; only those
    in ``least_docs`` documents of a lang or more count. A null lang, source or
    text counts as empty. Equal values go by the item's UTF-8 bytes. A source
    that is alone in its lang has no pairs, an empty table no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = keep(kept_terms(count_terms(docs), least_docs), "divergence_terms")
    groups = keep(group_sizes(docs, kept), "divergence_groups")
    pairs = compare_sources(kept, groups).withColumn("part", F.lit("pair"))
    terms = rank_terms(kept, groups, most).withColumn("part", F.lit("term"))
    return pairs.unionByName(terms).select("lang", "source", "part", "item", "value", "rank")


def audit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The divergence of the sources of all documents."""
    return audit_sources(read(spark, data_dir, "documents", "lang", "source", "text"))
