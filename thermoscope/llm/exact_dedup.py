"""Exact de-duplication with streaming state that never expires.

Fingerprints of the documents (digest, doc_id, locator) are landed in the shared folder and read
as a stream. Disk-backed state keyed by digest retains how many documents had it, the largest
doc_id and where that document is. It can be fed again: later documents meet the earlier ones.
Digests that occur twice are hits, and only for those are the full texts compared; should two
different texts share a digest, their documents are grouped by the whole text instead. A bitmap of
bounded size tells each task which texts may belong to a hit, so that the others need not travel.

Texts are equal when identical after lower-casing A-Z; a null text equals the empty one.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.llm.names import unused
from thermoscope.storage import run_dir

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # else each small partition reserves megabytes of disk
}
FEWEST_BITMAPS, MOST_BITMAPS = 1024, 16384  # of 4 KB each
HITS = "digest binary, keep struct<doc_id: bigint, locator: string>, group_size long"


def normalised(text: Column) -> Column:
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase)


def file_locator() -> Column:
    """Where a row read from Parquet lies: its file and its position there."""
    return F.concat_ws("#", F.hex(F.xxhash64("_metadata.file_path")), F.col("_metadata.row_index").cast("string"))


class DedupState:
    """Keyed state under ``folder``; each ``add`` takes landed fingerprints into it."""

    def __init__(self, spark: SparkSession, folder: str, digest_bytes: int = 32):
        self.spark, self.folder, self.digest_bytes = spark, folder, digest_bytes

    def add(self, docs: DataFrame, locator: Column) -> None:
        """Land the fingerprints of ``docs`` and update the state with them."""
        prints = docs.select(F.col("doc_id").cast("long"), locator.cast("string").alias("locator"), F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("sha256"))
        prints.write.mode("append").parquet(f"{self.folder}/fingerprints")
        before = {name: self.spark.conf.get(name, None) for name in STATE_STORE}
        for name, value in STATE_STORE.items():
            self.spark.conf.set(name, value)
        try:
            stream = self.spark.readStream.schema(prints.schema).parquet(f"{self.folder}/fingerprints")
            state = stream.groupBy(self._key().alias("digest")).agg(F.max(F.struct("doc_id", "locator")).alias("keep"), F.count("*").alias("group_size"))
            query = state.writeStream.outputMode("update").foreachBatch(self._land_hits).option("checkpointLocation", f"{self.folder}/state").trigger(availableNow=True).start()
            query.awaitTermination()
        finally:
            for name, value in before.items():
                if value is None:
                    self.spark.conf.unset(name)
                else:
                    self.spark.conf.set(name, value)

    def _key(self) -> Column:
        return F.substring("sha256", 1, self.digest_bytes)

    def _land_hits(self, changed: DataFrame, batch: int) -> None:
        changed.where("group_size > 1").write.mode("overwrite").parquet(f"{self.folder}/hits/batch={batch}")

    def fingerprints(self) -> DataFrame:
        return self.spark.read.schema("doc_id long, locator string, sha256 binary").parquet(f"{self.folder}/fingerprints").withColumn("digest", self._key())

    def hits(self) -> DataFrame:
        """Digests seen more than once, as last updated (both values only ever grow)."""
        landed = self.spark.read.schema(HITS).parquet(f"{self.folder}/hits")
        return landed.groupBy("digest").agg(F.max("keep").alias("keep"), F.max("group_size").alias("group_size"))


def _may_be_hit(texts: DataFrame, hits: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose digest is among ``hits``, and few others.

    Each digest sets one bit of 16 or more. The bitmaps take 64 MB at most; beyond 32 million hits
    they fill up, and more of the other rows come along.
    """
    bitmaps = min(MOST_BITMAPS, max(FEWEST_BITMAPS, 16 * hits.count() // 32768 + 1))
    bit = F.pmod(F.xxhash64("digest"), F.lit(bitmaps * 32768))
    marked = hits.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    placed = texts.withColumns({"bucket": F.bitmap_bucket_number(bit), "at": F.bitmap_bit_position(bit)})
    byte = F.conv(F.hex(F.substring("bits", (F.col("at") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return placed.join(F.broadcast(marked), "bucket").where(F.getbit(byte, (F.col("at") % 8).cast("int")) == 1).select(*texts.columns)


def find_copies(docs: DataFrame, locator: Column | None = None, digest_bytes: int = 32) -> DataFrame:
    """Which row of equal texts stays: the one with the largest doc_id.

    One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256, locator. Where the
    largest doc_id itself occurs several times with the text, one of those rows is kept. A null
    doc_id is less than any other. No documents, no rows. ``locator`` must name the same row each
    time ``docs`` is read; by default ``docs`` is taken to be read from Parquet files.
    """
    spark = docs.sparkSession
    locator = file_locator() if locator is None else locator
    state = DedupState(spark, run_dir(spark, "exact_dedup"), digest_bytes)
    state.add(docs, locator)
    prints, hits = state.fingerprints(), state.hits()
    texts = docs.select(F.col("doc_id").cast("long"), locator.cast("string").alias("locator"), normalised(F.col("text")).alias("text"))
    texts = _may_be_hit(texts.withColumn("digest", F.substring(F.unhex(F.sha2("text", 256)), 1, digest_bytes)), hits)
    clashing = texts.groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a != b").select("digest").checkpoint()
    if not clashing.isEmpty():
        texts = texts.join(clashing, "digest", "left_semi")
        exact = texts.groupBy("text").agg(F.max(F.struct("doc_id", "locator")).alias("keep"), F.count("*").alias("group_size"))
        by_text = texts.join(exact, "text").select("locator", "keep", "group_size")
        whole = prints.join(hits.join(clashing, "digest", "left_anti"), "digest", "left").join(clashing, "digest", "left_anti")
        apart = prints.join(by_text, "locator")
        prints = whole.unionByName(apart)
    else:
        prints = prints.join(hits, "digest", "left")
    own = F.struct("doc_id", "locator")
    return prints.select(
        "doc_id",
        F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("keep").isNull() | own.eqNullSafe(F.col("keep"))).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
        "locator",
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (read from Parquet) that stay, with all their columns."""
    stays = unused(docs, "stays")
    kept = find_copies(docs).where("kept").select(F.col("locator").alias(stays))
    return docs.join(kept, file_locator() == F.col(stays), "left_semi")
