"""How the sources of each language differ in the words they use.

Terms are counted in whole texts. Each source's use of a term is compared with that of every
other source and of the whole language, in billionths and with exact arithmetic.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from moodwire.llm.common import map_rows, staged

DOCUMENTS = 30  # a term must occur in as many documents of its language
SMOOTHING = 5  # added to every count
TOP_TERMS = 50
HELD_TERMS = 200_000  # distinct terms a task counts before it passes them on
CELLS = 1 << 20  # shares (sources times terms) compared in one task

# Terms are runs of ASCII letters and of everything beyond ASCII. In UTF-8 these are runs of bytes:
# A to Z become lower case, other bytes that no term has become spaces.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in bytes(range(256)).lower())


def _count_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(lang, source, text) to (lang, source, term, occurrences, documents); each group has a row for the empty term."""
    uses: dict = defaultdict(Counter)
    documents: dict = defaultdict(Counter)

    def counted() -> Iterator[tuple]:
        for group, terms in uses.items():
            for term, n in terms.items():
                yield *group, term.decode(), n, documents[group][term]
        uses.clear()
        documents.clear()

    held = 0
    for lang, source, text in rows:
        group, terms = (lang, source), text.translate(TERM_BYTES).split()
        before = len(uses[group])
        uses[group].update(terms)
        documents[group].update(set(terms))
        uses[group][b""] += 0
        held += len(uses[group]) - before
        if held > HELD_TERMS:
            yield from counted()
            held = 0
    yield from counted()


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): uses of every term per source and the documents with it.

    Null langs, sources and texts count as empty. The empty term, with no uses, stands for the source itself.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = map_rows(texts.withColumn("text", F.col("text").cast("binary")), _count_texts,
                      "lang string, source string, term string, n long, docs long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column, total: str, terms: str) -> Column:
    """1 + floor(10^9 (n + 5) / (total + 5 terms)), in decimals, which hold it exactly."""
    whole = F.col(total) + SMOOTHING * F.col(terms)
    return F.call_function("div", (n + SMOOTHING).cast("decimal(20,0)") * F.lit(10**9).cast("decimal(10,0)"), whole.cast("decimal(20,0)")) + 1


def skyband(rows: Iterable[tuple], k: int = TOP_TERMS) -> Iterator[tuple]:
    """Terms that fewer than ``k`` others of their source dominate.

    Rows are (lang, source, term, uses in the source, uses in the language). One term dominates
    another with no more uses in the source, no fewer in the language, and later in UTF-8 order.
    Rows come by source, most uses there first, then fewest in the language, then by term, so all that
    dominate a row come before it. It is enough to count those kept: whatever dominates a term
    that went also dominates all that the term does.
    """
    for _, own in groupby(rows, itemgetter(0, 1)):
        first: dict = {}  # a binary indexed tree over uses in the language: the k first terms of each node
        for row in own:
            term, node, ahead = row[2], row[4], 0
            while node and ahead < k:
                ahead += bisect_left(first.get(node, ()), term)
                node &= node - 1
            if ahead < k:
                yield row
                node = row[4]
                while node < 1 << 63:
                    insort(first.setdefault(node, []), term)
                    del first[node][k:]
                    node += node & -node


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed differences between all sources of a language over one block of terms, a source at a time.

    Rows are (lang, block, source, term, share); those without a term hold a source's share of terms it never uses.
    """
    rows = pa.Table.from_batches(batches)
    lang = rows["lang"][0]
    shares = rows["share"].to_numpy()
    sources, terms = (rows[c].combine_chunks().dictionary_encode() for c in ("source", "term"))
    names, source = sources.dictionary, sources.indices.to_numpy()
    unused = np.asarray(terms.is_null())
    grid = np.zeros((len(names), len(terms.dictionary)), np.int64)
    grid[source[unused]] = shares[unused][:, None]
    grid[source[~unused], terms.indices.drop_null().to_numpy()] = shares[~unused]
    for i in range(1, len(names)):
        yield pa.RecordBatch.from_arrays([pa.repeat(lang, i), pa.repeat(names[i], i), names[:i], pa.array(np.abs(grid[:i] - grid[i]).sum(1))],
                                         ["lang", "source", "item", "value"])


def source_distances(cells: DataFrame, sources: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language, both ways: how much their shares differ in all.

    Blocks of terms are compared apart and then summed. Work and result grow with the square of a language's sources.
    """
    blocks = F.ceil(F.col("sources") * F.col("terms") / CELLS).cast("int")
    used = cells.select("lang", F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block"), "source", "term", "share")
    unused = sources.where("terms > 0").select("lang", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "source",
                                               F.lit(None).cast("string").alias("term"), _share(F.lit(0), "total", "terms").alias("share"))

    parts = used.union(unused).groupBy("lang", "block").applyInArrow(_distances, "lang string, source string, item string, value long")
    once = parts.groupBy("lang", F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item")).agg(F.sum("value").alias("value"))
    found = once.union(once.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    a, b = (sources.where("terms = 0").select("lang", F.col("source").alias(c)) for c in ("source", "item"))
    return found.union(a.join(b, "lang").where("source <> item").select("lang", "source", "item", F.lit(0).cast("long")))


def _thinned(terms: DataFrame) -> DataFrame:
    """``skyband`` of every partition."""
    return map_rows(terms.sortWithinPartitions("lang", "source", F.desc("n"), "lang_n", "term"), skyband,
                    "lang string, source string, term string, n long, lang_n long")


def overused_terms(cells: DataFrame, sources: DataFrame) -> DataFrame:
    """(lang, source, item, value) of terms that a source uses more than its language, by how much; the first TOP_TERMS are all there.

    The difference never falls with more uses in the source, nor rises with more in the language.
    So each partition passes on only terms that few others dominate, these are thinned
    again per source, and exact shares are worked out for the survivors alone.
    """
    survivors = _thinned(_thinned(cells.select("lang", "source", "term", "n", "lang_n")).repartition("lang", "source"))
    difference = _share(F.col("n"), "total", "terms") - _share(F.col("lang_n"), "lang_total", "terms")
    return survivors.join(sources, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), difference.alias("value")).where("value > 0")


def audit_sources(docs: DataFrame) -> DataFrame:
    """Columns lang, source, part, item, value, rank, the largest difference first and ties in UTF-8 order.

    Part ``pair`` holds for each source every other one of its language and the sum of differences
    between their shares of all kept terms. Part ``term`` holds up to TOP_TERMS terms whose
    share in the source exceeds that in the language. Nulls count as empty, repeated documents
    count each time, and a language without kept terms has pairs that differ by 0.
    """
    counts = staged(term_counts(docs), "divergence")
    known = counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= DOCUMENTS)
    cells = staged(counts.drop("docs").join(known.drop("docs"), ["lang", "term"]), "divergence")
    langs = cells.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.countDistinct("term").alias("terms"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    every = counts.where("term = ''").select("lang", "source")
    sources = every.join(every.groupBy("lang").agg(F.count("*").alias("sources")), "lang").join(langs, "lang", "left") \
        .join(totals, ["lang", "source"], "left").fillna(0)
    sources = staged(sources, "divergence")
    shares = cells.join(sources, ["lang", "source"]).withColumn("share", _share(F.col("n"), "total", "terms"))
    pairs = source_distances(shares, sources).withColumn("part", F.lit("pair"))
    found = pairs.unionByName(overused_terms(cells, sources).withColumn("part", F.lit("term")))
    order = W.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS)) \
        .select("lang", "source", "part", "item", "value", "rank")
