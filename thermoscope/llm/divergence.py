"""How far the sources of each language differ in their words, and by which words.

Identical texts of a language are read once and count as often as each source has them. Of two
sources only the terms that at least one of them has are compared; all others differ by the same
amount, so that they are counted and not visited.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoscope.llm.terms import count_terms, distinct_texts

SCALE = 1_000_000_000
PART_ENTRIES = 500_000
CHUNK_CELLS = 4_000_000


def _share(n: Column, total: Column, kept: Column) -> Column:
    """1 + floor(SCALE * (n + 5) / (total + 5 * kept)), exactly."""
    wide = (n + 5).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return 1 + F.call_function("div", wide, (total + 5 * kept).cast("decimal(20,0)"))


def audit(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Per lang and source of ``docs``: the distance to each other source, and the terms it has more of.

    ``docs`` has text, lang and source; null counts as ''. Each lang keeps the terms that occur in at
    least ``min_docs`` of its documents. A term's share of a group is its smoothed frequency there in
    billionths. Returns lang, source, part, item, value, rank: of part ``pair`` the other sources with
    the summed differences of all shares, of part ``term`` the ``top_terms`` terms whose share exceeds
    the whole language's by most. Ties go to the smaller item. Sources without terms take part with
    even shares; a language without kept terms has distances of 0; an empty table gives no rows.
    """
    counts = count_terms(distinct_texts(docs, "lang", "source"))
    kept = (
        counts.groupBy("grp", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("member", "n")).alias("held"))
        .where(F.col("docs") >= min_docs)
        .select("grp", "term", "lang_n", "held")
        .checkpoint()
    )
    entries = kept.select("grp", "term", "lang_n", F.inline("held"))
    langs = kept.groupBy("grp").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"))
    totals = entries.groupBy("grp", "member").agg(F.sum("n").alias("total"))
    every = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in (("lang", "grp"), ("source", "member"))]).distinct()
    groups = every.join(langs, "grp", "left").join(totals, ["grp", "member"], "left").na.fill(0).checkpoint()
    shares = entries.join(groups, ["grp", "member"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("kept")))
    result = ["grp", "member", "part", "item", "value"]

    over = F.col("p") - _share(F.col("lang_n"), F.col("lang_total"), F.col("kept"))
    terms = shares.withColumns({"value": over, "part": F.lit("term"), "item": F.col("term")}).where("value > 0").select(*result)
    pairs = source_distances(shares.select("grp", "member", "term", "p"), groups).withColumn("part", F.lit("pair")).select(*result)

    def ranked(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("grp", "member").orderBy(F.desc("value"), "item")
        return rows.withColumn("rank", F.row_number().over(order))

    return ranked(pairs).unionByName(ranked(terms).where(F.col("rank") <= top_terms)).withColumnsRenamed({"grp": "lang", "member": "source"})


def source_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """The summed difference of all shares between every two members of a grp.

    ``shares`` has the terms that a member has (grp, member, term, p). In ``groups`` (grp, member,
    total, kept) stands what a missing term's share follows from. Terms are dealt over tasks; each adds
    up its own for all members of the grp. The result has as many rows as a grp has pairs.
    """
    parts = 1 + shares.count() // PART_ENTRIES
    dealt = shares.withColumn("deal", F.pmod(F.xxhash64("term"), F.lit(parts)))
    floor = F.when(F.col("kept") > 0, _share(F.lit(0), F.col("total"), F.col("kept"))).otherwise(0)
    members = groups.select("grp", "member", floor.alias("floor"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("deal"))

    def compare(held: pa.Table, members: pa.Table) -> pa.Table:
        names = members["member"].combine_chunks()
        floor = members["floor"].to_numpy()
        size = len(names)
        sums = np.zeros((size, size), np.int64)
        if held.num_rows:
            term = held["term"].combine_chunks().dictionary_encode().indices.to_numpy()
            own = pc.index_in(held["member"].combine_chunks(), names).to_numpy()
            p, order = held["p"].to_numpy(), np.argsort(term, kind="stable")
            step = max(1, CHUNK_CELLS // size)
            for low in range(0, int(term.max()) + 1, step):
                at = order[np.searchsorted(term, low, sorter=order) : np.searchsorted(term, low + step, sorter=order)]
                table = np.tile(floor, (min(step, int(term.max()) + 1 - low), 1))
                has = np.zeros(table.shape, bool)
                table[term[at] - low, own[at]], has[term[at] - low, own[at]] = p[at], True
                both = np.zeros((size, size), np.int64)
                for one in range(size):
                    rows = np.flatnonzero(has[:, one])
                    apart, other = np.abs(table[rows] - table[rows, one][:, None]), has[rows]
                    sums[one] += apart.sum(axis=0)
                    sums[:, one] += (apart * ~other).sum(axis=0)
                    both[one] = other.sum(axis=0)
                either = both.diagonal()[:, None] + both.diagonal() - both
                sums += (len(table) - either) * np.abs(floor[:, None] - floor)
        one, other = np.nonzero(~np.eye(size, dtype=bool))
        grp = members["grp"].combine_chunks().take(pa.array(one))
        return pa.table({"grp": grp, "member": names.take(pa.array(one)), "item": names.take(pa.array(other)), "value": sums[one, other]})

    found = dealt.groupBy("grp", "deal").cogroup(members.groupBy("grp", "deal")).applyInArrow(compare, "grp string, member string, item string, value long")
    return found.groupBy("grp", "member", "item").agg(F.sum("value").alias("value"))
