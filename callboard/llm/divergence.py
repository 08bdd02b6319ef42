"""How far the sources of a corpus differ in their words, language by language.

Terms are counted in shards: pointers to all word starts of a shard are sorted,
so that equal words stand together and each run of them gives a term's counts
by source. Spark adds up the shards. Every source then has a smoothed
distribution over its language's terms, and sources are compared by the
chi-square distance of those distributions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from callboard.llm.rows import read_table, row_groups, settle
from callboard.llm.word_pointers import Words

LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True
#: Documents of its language that must hold a term, and terms listed for each source.
MIN_DOCUMENTS = 3
TOP_TERMS = 200
#: Probabilities are whole parts of this.
UNIT = 1_000_000_000
SHARD_BYTES = 32_000_000
#: Probabilities of one block of terms that are compared at once.
BLOCK_CELLS = 4_000_000


def shard_counts(texts: pa.Array, groups: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Group, term, occurrences and documents, for every term and group that meet in a shard.

    ``groups`` gives each text's group as a number.
    """
    by_group = np.argsort(groups.to_numpy(), kind="stable")
    place = np.empty_like(by_group)
    place[by_group] = np.arange(len(by_group))
    group_at = groups.to_numpy()[by_group]
    words = Words(texts, LETTERS, lower=True)
    order, new = words.sorted()
    # equal words by document, and documents by group
    term = np.cumsum(new) - 1
    seen = np.sort(term * len(place) + place[words.rows[order]])
    term, document = np.divmod(seen, len(place))
    group = group_at[document]
    first = np.ones(len(seen), bool)
    first[1:] = (term[1:] != term[:-1]) | (group[1:] != group[:-1])
    new_document = np.ones(len(seen), np.int64)
    new_document[1:] = seen[1:] != seen[:-1]
    runs = np.flatnonzero(first)
    counts = np.diff(runs, append=len(seen))
    documents = np.add.reduceat(new_document, runs) if len(runs) else runs
    return group[runs], words.texts(order[new]).take(pa.array(term[runs])), counts, documents


def count_terms(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, documents)`` over all of ``docs (text, lang, source)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ((b["text"], b["lang"], b["source"]) for b in batches)
        for texts, langs, sources in row_groups(columns, SHARD_BYTES):
            pairs = pa.StructArray.from_arrays([langs, sources], ["lang", "source"])
            names = list(dict.fromkeys((p["lang"], p["source"]) for p in pairs.to_pylist()))
            number = {name: i for i, name in enumerate(names)}
            groups = pa.array([number[p["lang"], p["source"]] for p in pairs.to_pylist()], pa.int64())
            group, terms, counts, documents = shard_counts(texts, groups)
            yield pa.RecordBatch.from_arrays(
                [pa.array([n[k] for n in names], pa.string()).take(pa.array(group)) for k in (0, 1)]
                + [terms, pa.array(counts), pa.array(documents)], ["lang", "source", "term", "n", "documents"])

    counted = docs.select("text", "lang", "source").mapInArrow(count, "lang string, source string, term string, n long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def shares(count: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Smoothed probabilities of terms seen ``count`` times, in parts of :data:`UNIT`; ``size`` is all counts, each plus one.

    Long division by thousands, so that no product leaves 64 bits.
    """
    parts, rest = np.zeros_like(count), count + 1
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, size)
        parts = parts * 1000 + digits
    return parts + 1


def source_distances(terms: DataFrame, sizes: dict[str, dict[str, int]]) -> DataFrame:
    """``(lang, source, item, value)``: the summed distance of each source from each other one of its language.

    ``terms`` holds one row per language and term, with the term's count in
    every source that uses it. ``sizes`` has an entry for every source; as the
    result has one for every two sources of a language, they fit the driver.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(of), len(of)), np.int64) for lang, of in sizes.items()}
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                names, size = pa.array(list(sizes[lang]), pa.string()), np.fromiter(sizes[lang].values(), np.int64)
                found = batch.filter(pc.equal(batch["lang"], lang))["counts"]
                step = max(1, BLOCK_CELLS // len(size))
                for block in (found.slice(i, step) for i in range(0, len(found), step)):
                    uses, count = block.flatten(), np.zeros((len(block), len(size)), np.int64)
                    count[pc.list_parent_indices(block).to_numpy(), pc.index_in(uses.field("source"), names).to_numpy()] = uses.field("n")
                    q = shares(count, size)
                    for i in range(len(size)):
                        sums[lang][i] += ((q[:, i : i + 1] - q) ** 2 // q).sum(axis=0)
        for lang, total in sums.items():
            names = pa.array(list(sizes[lang]), pa.string())
            one, other = (pa.array(x.ravel()) for x in np.indices(total.shape))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * total.size, pa.string()), names.take(one), names.take(other), pa.array(total.ravel())],
                ["lang", "source", "item", "value"])

    partial = terms.select("lang", "counts").mapInArrow(compare, "lang string, source string, item string, value long")
    return partial.where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def ranked(rows: DataFrame) -> DataFrame:
    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(best_first))


def audit_sources(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                  min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """What sets each source apart from its language: ``(lang, source, part, item, value, rank)``.

    Part ``pair`` lists the other sources of the language by their distance,
    part ``term`` the ``top_terms`` terms that the source uses more than its
    language does. Terms are runs of letters and non-ASCII characters, A-Z in
    small letters, that at least ``min_documents`` documents of the language
    hold. NULL texts, languages and sources are read as empty ones. A source
    without terms is compared as well; where a language has no terms, all
    distances are 0. Equal values are ranked by item in byte order.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for name, c in (("text", text_col), ("lang", lang_col), ("source", source_col))])
    terms = settle(count_terms(docs).groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("counts"),
    ).where(F.col("documents") >= min_documents).drop("documents"))
    uses = terms.select("lang", "term", F.col("n").alias("all"), F.inline("counts"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    sources = settle(docs.select("lang", "source").distinct().join(langs, "lang", "left").join(
        uses.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").select(
        "lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("terms", "lang_total", "total")]))

    sizes: dict[str, dict[str, int]] = {}
    for r in sources.collect():
        sizes.setdefault(r.lang, {})[r.source] = r.total + r.terms
    others = sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = others.join(source_distances(terms, sizes), ["lang", "source", "item"], "left").withColumn(
        "value", F.coalesce("value", F.lit(0)))

    def share(count: str, total: str) -> Column:
        return F.expr(f"1 + ({UNIT} * cast({count} + 1 as decimal(20, 0))) div ({total} + terms)")

    typical = uses.join(sources, ["lang", "source"]).withColumns({"p": share("n", "total"), "q": share("all", "lang_total")}).where("p > q")
    typical = typical.select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    parts = {"pair": ranked(pairs), "term": ranked(typical).where(F.col("rank") <= top_terms)}
    pair, term = (rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, rows in parts.items())
    return pair.unionByName(term)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that are typical of each."""
    return audit_sources(read_table(spark, folder, "documents"))
