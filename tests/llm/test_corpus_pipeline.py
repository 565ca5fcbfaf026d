"""Stages of the corpus pipeline on rows without id and with repeated ids."""

from __future__ import annotations

from collections import defaultdict

import pytest
from corpus_rows import SCHEMA, bag, corpus, smallest_reachable, words
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm.host_quality import judge_documents
from tillroll.llm.packing import pack
from tillroll.llm.simhash import fingerprint, near_duplicate_texts

#: Made-up rows: a good text without id, and one under the id of a short text.
GOOD = " ".join(f"word{i}" for i in range(80))
ODD = [(None, GOOD, "xx", "s1", 1, 1, None), (9001, GOOD + " more", "xx", "s1", 1, 1, None),
       (9001, "too short", "xx", "s1", 1, 1, None), (None, GOOD[::-1], "xx", "s2", 1, 1, None)]


@pytest.fixture(scope="module")
def rows():
    return corpus() + ODD


def test_each_row_is_judged_by_itself(spark, rows):
    numbered = spark.createDataFrame([(i, *r[1:]) for i, r in enumerate(rows)], SCHEMA)
    kept = [rows[r["doc_id"]] for r in judge_documents(numbered).where("kept").collect()]
    assert ODD[0] in kept and ODD[1] in kept and ODD[2] not in kept
    assert bag(corpus_pipeline.quality_rules(spark, spark.createDataFrame(rows, SCHEMA), "").collect()) == bag(kept)


def test_one_row_stays_of_each_near_duplicate_group(spark, rows):
    prints = [fingerprint(r[1], 4) for r in rows]
    group_of = smallest_reachable(list(range(len(rows))), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    ids = defaultdict(list)
    for group, r in zip(group_of, rows):
        ids[group].append(r[0])
    want = [min((i for i in group if i is not None), default=None) for group in ids.values()]
    left = corpus_pipeline.near_dedup(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert bag((r["doc_id"],) for r in left) == bag((i,) for i in want)
    assert {group_of[rows.index(tuple(r))] for r in left} == set(ids)


def test_copies_and_near_duplicates_are_packed_apart(spark):
    # Made-up texts: a document with a shortened copy, and two that differ in the last word.
    long = " ".join(f"word{i}" for i in range(400))
    copies = spark.createDataFrame([(1, long, "a"), (1, long[:900], "b"), (None, long, "c"), (None, long, "d")],
                                   "doc_id long, text string, source string")
    packed = corpus_pipeline.packing(spark, copies, "").collect()
    assert len({(r["bin_id"], r["doc_id"]) for r in packed}) == 4
    # Two documents without id that begin alike; the mix takes the first once and a half.
    unnamed = spark.createDataFrame([(None, long, "a", 0), (None, long + " end", "b", 0), (None, long[::-1], "c", 0)],
                                    "doc_id long, text string, source string, n_chars long")
    mixed = corpus_pipeline.source_mix(spark, unnamed, "")
    assert {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.count_distinct("doc_id").alias("n")).collect()} == {
        "a": 1, "b": 1, "c": 1}
    packed = corpus_pipeline.packing(spark, mixed, "").collect()
    assert len(packed) == mixed.count() == 4 and len({(r["bin_id"], r["doc_id"]) for r in packed}) == 4
    near = spark.createDataFrame([(1, long, "a"), (2, long + " end", "b"), (3, "something else", "c")], copies.schema)
    packed = {r["doc_id"]: r["bin_id"] for r in pack(near, merged=near_duplicate_texts(near)).collect()}
    assert packed[1] != packed[2] and packed[3] in (packed[1], packed[2])


#: Names that the operators use or used for columns of their own.
HELPERS = ("row", "_row", "_id", "_sig", "keep", "_keep", "left", "_size", "_words", "_nth", "sig", "own_doc_id")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_columns_named_like_helpers_stay(spark, rows, name, stage):
    plain = spark.createDataFrame(rows, SCHEMA).drop("keep", "size")
    docs = plain.withColumns({h: F.concat(F.lit(h), F.coalesce("source", F.lit("-"))) for h in HELPERS})
    left = stage(spark, docs, "")
    assert left.columns == docs.columns
    left = left.collect()
    assert left and all(r[h] == h + (r["source"] or "-") for r in left for h in HELPERS)
    assert bag((r["doc_id"], r["text"]) for r in left) == bag(
        (r["doc_id"], r["text"]) for r in stage(spark, plain, "").collect())


def test_line_stage_keeps_every_row(spark, rows):
    left = corpus_pipeline.line_dedup(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert bag((r["doc_id"], r["size"]) for r in left) == bag((r[0], r[5]) for r in rows)
    assert all(r["n_chars"] == len(r["text"]) for r in left)
    # The shared line is spelled in two ways that differ in accented capitals; each stays once.
    assert sum(r["text"].count(" end\t") for r in left) == 2


def test_all_stages_in_turn(spark, rows, tmp_path):
    good = [(10_000 + i, " ".join(f"w{i}x{j}" for j in range(90 + i)), "xx", f"s{i % 3}", 1, 1, None) for i in range(30)]
    spark.createDataFrame(rows + good + [(20_000, *good[0][1:])], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    long_enough = {r[0] for r in rows + good if len(words(r[1])) >= 50}
    named = {r["doc_id"] for r in packed if r["doc_id"] >= 0}
    assert named <= long_enough and 20_000 not in named and len(named & {r[0] for r in good}) > 15
    ends = {}
    for r in sorted(packed, key=lambda r: (r["bin_id"], r["offset"])):
        assert r["offset"] == ends.get(r["bin_id"], 0)
        ends[r["bin_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048
