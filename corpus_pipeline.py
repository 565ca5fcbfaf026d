"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before it left and the folder of the source tables, and returns
documents of the same columns; the last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.scratch import new_run_folder
from tillroll.llm.common import own_columns, set_aside
from tillroll.llm.host_quality import judge_documents
from tillroll.llm.line_dedup import drop_common_lines
from tillroll.llm.mixing import mixed_documents
from tillroll.llm.packing import pack
from tillroll.llm.simhash import near_duplicates
from tillroll.sources.tables import table_path


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` set aside, with ``row``: a hash of all columns and of which of
    them are null.  Verdicts are given by it, since ``doc_id`` may be null or
    stand for several texts."""
    return set_aside(docs).withColumn(
        "row", F.xxhash64(*[F.col(f"own_{c}") for c in docs.columns], *[F.col(f"own_{c}").isNull() for c in docs.columns]))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a failed host.

    Each row is judged by its own text and host, with or without ``doc_id``;
    repeated rows stay repeated, and a null text fails."""
    keyed = _keyed(docs)
    kept = judge_documents(keyed.select(F.col("row").alias("doc_id"), F.col("own_text").alias("text"),
                                        F.col("own_source").alias("source"))).where("kept")
    return keyed.join(kept.select(F.col("doc_id").alias("row")).distinct(), "row", "left_semi").select(
        *own_columns(docs.columns))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share from all but one of them.

    Every row stays, also one that loses all its lines.  A null text becomes an
    empty one; rows without ``doc_id`` keep their lines, and rows that repeat a
    ``doc_id`` count as one document."""
    left = drop_common_lines(docs)
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest
    ``doc_id``, or one without id if the group has no other.  Rows that repeat
    a ``doc_id`` are compared by their texts like any others."""
    keyed = _keyed(docs)
    groups = (near_duplicates(keyed.select(F.col("row").alias("doc_id"), F.col("own_text").alias("text")),
                              shingle_words=4, max_bits=4)
              .select(F.col("doc_id").alias("row"), "component_id").distinct())
    order = F.struct(F.col("own_doc_id").isNull(), "own_doc_id", "row")
    first = (keyed.select("row", "own_doc_id").join(groups, "row").groupBy("component_id")
             .agg(F.min(order).alias("first")).select("first.row"))
    return keyed.dropDuplicates(["row"]).join(first, "row", "left_semi").select(*own_columns(docs.columns))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out sources to their target weights.

    A null source is a source of its own, and texts without words are never
    taken.  A document without ``doc_id`` gets a negative one made from its
    text, by which its copies are known for copies also where one is cut."""
    made = -F.shiftrightunsigned(F.xxhash64("text"), 1) - 1
    named = docs.withColumn("doc_id", F.coalesce("doc_id", made))
    return mixed_documents(named).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 words.

    Copies of a document, the shortened one included, go to different
    sequences.  A row without ``doc_id`` is only a copy of those with its text."""
    return pack(docs, cluster=F.coalesce(F.col("doc_id").cast("string"), F.sha2("text", 256)))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing and rereading the result of
    each, and return that of the last."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = f"{new_run_folder(spark, 'corpus')}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
