"""Removal of boilerplate lines that many documents share.

Line hashes are range-partitioned and sorted by document and position inside
each key, so that one pass over a partition streams every line's first
occurrence and counts its documents.  The range also covers a slice number of
the document: a line of very many documents is spread over partitions, and
one small row per slice is combined afterwards.  What comes back is a bitmap
of kept lines per document, in 64-line words of which only those with a
dropped line are listed; the text itself never moves with the hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import SPACES, own_columns, set_aside, staged, with_lookup

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: Column) -> Column:
    """The text's lines; null is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without outer ASCII white space, A-Z lower-cased."""
    bare = F.btrim(line, F.lit(SPACES))
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def keep_bitmaps(docs: DataFrame, least_chars: int, least_docs: int) -> DataFrame:
    """(doc_id, sig, keep): for each text that loses lines, a map from word
    number to the bits of the kept ones among its 64 lines."""
    keys = F.filter(F.transform(lines_of(F.col("text")), lambda line, i: F.struct(i.alias("line"), line.alias("raw"))),
                    lambda x: F.char_length(F.btrim(x["raw"], F.lit(SPACES))) >= least_chars)
    hashed = F.transform(keys, lambda x: F.struct(
        x["line"].alias("line"), F.transform(F.array(line_key(x["raw"])), lambda k: F.struct(
            F.xxhash64(k).alias("h"), F.xxhash64(F.lit(1), k).alias("g")))[0].alias("key")))
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = staged(docs.where("doc_id is not null")
                   .select("doc_id", F.xxhash64("text").alias("sig"), F.explode(hashed).alias("x"))
                   .select("doc_id", "sig", "x.line", "x.key.h", "x.key.g",
                           F.pmod(F.xxhash64("doc_id"), F.lit(slices)).cast("int").alias("slice")), "lines")
    by_document = Window.partitionBy("h", "g", "slice").orderBy(F.desc("doc_id"))
    by_position = Window.partitionBy("h", "g", "slice").orderBy(F.desc("doc_id"), "line")
    firsts = (lines.select("h", "g", "slice", "doc_id", "line").repartitionByRange(slices, "h", "g", "slice")
              .withColumn("nth", F.row_number().over(by_position))
              .withColumn("docs", F.dense_rank().over(by_document))
              .groupBy("h", "g", "slice")
              .agg(F.max("docs").alias("docs"), F.max(F.when(F.col("nth") == 1, F.col("doc_id"))).alias("keeper")))
    common = staged(firsts.groupBy("h", "g").agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))
                    .where(F.col("docs") >= least_docs).select("h", "g", "keeper"), "lines")
    dropped = with_lookup(lines, common, ["h", "g"], "inner").where(F.col("doc_id") != F.col("keeper"))
    word = F.floor(F.col("line") / 64).cast("int")
    bit = F.expr("shiftleft(1L, cast(line % 64 as int))")
    return (dropped.groupBy("doc_id", "sig", word.alias("word")).agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
            .groupBy("doc_id", "sig")
            .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep")))


def drop_common_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """``docs`` with ``text`` less its common lines, plus ``n_lines`` (before)
    and ``n_dropped``.

    Lines are equal if they match after stripping outer ASCII white space and
    lower-casing A-Z.  A line of at least ``least_chars`` characters found in
    at least ``least_docs`` documents stays only in the document with the
    largest ``doc_id`` that holds it, there as often as it occurs.  A null or
    empty text is one empty line.  Rows without ``doc_id`` stay as they are
    and count for nothing; rows that repeat a ``doc_id`` are one document.
    Other columns stay, but for any named ``n_lines`` or ``n_dropped``.
    """
    keep = keep_bitmaps(docs, least_chars, least_docs)
    joined = set_aside(docs).join(
        keep, (F.col("own_doc_id") == F.col("doc_id")) & (F.xxhash64("own_text") == F.col("sig")), "left")

    def kept(_: Column, i: Column) -> Column:
        bits = F.coalesce(F.try_element_at(F.col("keep"), F.floor(i / 64).cast("int")), F.lit(-1).cast("long"))
        return F.getbit(bits, (i % 64).cast("int")) == 1

    lines = lines_of(F.col("own_text"))
    left = F.when(F.col("keep").isNull(), lines).otherwise(F.filter(lines, kept))
    own = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    return (joined.select(*[f"own_{c}" for c in own], F.size(lines).cast("long").alias("n_lines"), left.alias("left"))
            .select(*own_columns(own), F.array_join("left", "\n").alias("text"), "n_lines",
                    (F.col("n_lines") - F.size("left")).alias("n_dropped")))
