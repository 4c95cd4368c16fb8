"""Exact de-duplication against a persistent digest index.

The index is a Parquet table bucketed and sorted by the SHA-256 digest of the
text without white space.  A new batch is reduced to one row per digest, joined
with the index bucket by bucket, and only digests the index lacks are appended.
The index knows which batch brought a digest: a batch that is run again under its name,
say after a crash, keeps the same documents as before and adds nothing.

Defined results: a null text counts as empty, and all empty texts are copies of
each other.  Of equal texts in a batch the row with the most code points in the
original text stays, then the smallest doc_id (a null doc_id last).  A row that
repeats the doc_id of the row that stays is counted in ``group_size`` but not
kept.  Other columns play no part, whatever their names.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.llm.rows import SPACE, documents, stored, text_or_empty, unused_name
from weekcast.session import new_output_dir


def text_digest(column: str = "text") -> Column:
    """SHA-256 (lowercase hex) of the text without white space."""
    return F.sha2(F.regexp_replace(text_or_empty(column), SPACE + "+", ""), 256)


def open_index(spark: SparkSession, path: str, buckets: int = 64) -> str:
    """Register the digest index stored at ``path`` (made when absent) and return its table name.

    ``buckets`` is fixed when the index is made: choose it so that one bucket
    of the expected index fits a task (a digest takes about 50 bytes).
    """
    name = "digest_index_" + hashlib.md5(path.encode()).hexdigest()[:16]
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT, batch STRING)
        USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS
        LOCATION '{path}'""")
    return name


def deduplicate(docs: DataFrame, index: str, batch_name: str | None = None) -> DataFrame:
    """Decide every row of ``docs`` against the ``index`` table and append its new digests.

    Digests that the index has from a batch of the same ``batch_name`` count as new; without a
    name the batch is like no other.

    Returns doc_id, n_chars, keep_id (the document that stays, possibly of an
    earlier batch), group_size (rows of this batch with the text), kept, text_sha256.
    """
    spark, batch_name = docs.sparkSession, batch_name or uuid.uuid4().hex
    batch = stored(docs.select("doc_id", F.char_length(text_or_empty()).alias("n_chars"),
                               F.unhex(text_digest()).alias("digest")), "digests")
    # The order (most code points, smallest doc_id) as one maximum: Spark reduces
    # each group before the shuffle, so a group of any size sends a row per task.
    rank = F.struct("n_chars", F.col("doc_id").isNotNull().alias("known"), (-F.col("doc_id")).alias("first"))
    groups = batch.groupBy("digest").agg(F.max(rank).alias("best"), F.count("*").alias("group_size"))
    known = spark.table(index).where(F.col("batch") != batch_name).select("digest", F.col("keep_id").alias("earlier_id"), F.lit(True).alias("indexed"))
    groups = stored(
        groups.hint("merge").join(known, "digest", "left")
        .select("digest", "group_size", F.coalesce("indexed", F.lit(False)).alias("indexed"),
                F.when(F.col("indexed"), F.col("earlier_id")).otherwise(-F.col("best.first")).alias("keep_id"),
                F.col("best.n_chars").alias("keep_chars")), "digest-groups")
    fresh = groups.join(spark.table(index).select("digest").hint("merge"), "digest", "left_anti")
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'").head()["data_type"])
    (fresh.select("digest", "keep_id", F.lit(batch_name).alias("batch")).repartition(buckets, "digest")
     .write.mode("append").format("parquet").bucketBy(buckets, "digest").sortBy("digest").saveAsTable(index))

    copy = F.row_number().over(Window.partitionBy("digest", "doc_id").orderBy(F.desc("n_chars")))
    stays = (~F.col("indexed") & F.col("doc_id").eqNullSafe(F.col("keep_id"))
             & (F.col("n_chars") == F.col("keep_chars")) & (F.col("copy") == 1))
    return (batch.withColumn("copy", copy).join(groups, "digest")
            .select("doc_id", "n_chars", "keep_id", "group_size", stays.alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def without_copies(docs: DataFrame, index: str, batch_name: str | None = None) -> DataFrame:
    """``docs`` without the rows whose text the index or an earlier row of ``docs`` has (see :func:`deduplicate`)."""
    kept = deduplicate(docs, index, batch_name).where("kept")
    digest, chars = unused_name(docs, "digest"), unused_name(docs, "chars")
    marked = docs.withColumns({digest: text_digest(), chars: F.char_length(text_or_empty())})
    same = (marked["doc_id"].eqNullSafe(kept["doc_id"]) & (marked[digest] == kept["text_sha256"])
            & (marked[chars] == kept["n_chars"]))
    # Rows repeated as a whole all match; one of them stays.
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", digest]).select(*docs.columns)


def new_index(spark: SparkSession) -> str:
    """An empty index in the shared folder, with a bucket for each shuffle partition of the session."""
    return open_index(spark, new_output_dir(spark, "digest-index"), int(spark.conf.get("spark.sql.shuffle.partitions")))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays for its text, decided against a new index."""
    return deduplicate(documents(spark, data_dir), new_index(spark)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_COPIES_SQL = r"""
WITH d AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256
    FROM documents
),
g AS (
    SELECT *, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY text_sha256) AS group_size
    FROM d
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM g"""
