"""Language-model scores: exact counts, a normalised model that sees only
earlier words of the same text, and better chances for held-out documents."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from corpus_rows import ASCII_LOWER, SCHEMA, corpus, words
from pyspark.sql import functions as F

from tillroll.llm import attention
from tillroll.llm.common import staged
from tillroll.llm.lm_scoring import chunks, count_ids, different_words, score_documents, vocabulary

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_counts(rows: list[tuple]) -> list[tuple]:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score) per row."""
    texts = [(d, d is not None and zlib.crc32(str(d).encode()) % 7 == 2, [*words((t or "").translate(ASCII_LOWER)), None])
             for d, t in rows]
    counts = Counter(w for _, held, tokens in texts if not held for w in tokens)
    total = sum(counts.values())
    base = lambda w: math.log10((counts[w] + 1) / (total + len(counts) + 1))
    return [(d, held, len(t), sum(w in counts for w in t), total, sum(map(base, t))) for d, held, t in texts]


def scored(df) -> list:
    return score_documents(df.withColumn("held", F.crc32(F.col("doc_id").cast("string")) % 7 == 2), TOKENIZER)


def assert_counts(got: list, want: list[tuple]) -> None:
    key = lambda r: (r[0] is None, r[0] or 0, r[2], r[5])
    got, want = sorted(got, key=key), sorted(want, key=key)
    assert [tuple(r)[:5] for r in got] == [r[:5] for r in want]
    assert [r["base_score"] for r in got] == pytest.approx([r[5] for r in want], rel=1e-9)
    assert all(r["score"] < 0 and math.isfinite(r["score"]) for r in got)


def test_odd_documents(spark):
    rows = corpus()
    assert_counts(scored(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect(), plain_counts([r[:2] for r in rows]))
    assert scored(spark.createDataFrame([], SCHEMA)).collect() == []
    blank = scored(spark.createDataFrame([(1, " ", *[None] * 5), (2, None, *[None] * 5)], SCHEMA)).collect()
    assert_counts(blank, plain_counts([(1, " "), (2, None)]))


def test_every_training_document_teaches_the_order_of_words(spark):
    """Turning a document's words round keeps all counts, so others' scores
    change only if the model has read it."""
    texts = [" ".join(f"w{i * j % 7} and the" for j in range(9)) for i in range(1, 9)]
    def first_score(turned: int | None) -> float:
        rows = [(i, " ".join(t.split()[::-1]) if i == turned else t, i == 0) for i, t in enumerate(texts)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean").coalesce(1)
        return score_documents(docs, TOKENIZER).where("doc_id = 0").first()["score"]

    plain = first_score(None)
    assert first_score(None) == plain
    assert first_score(5) != plain


def test_words_of_a_chunk_travel_in_few_rows(spark):
    text = " ".join(f"w{i}" for i in range(20_000))
    docs = spark.createDataFrame([(1, text, False)], "doc_id long, text string, held boolean")
    assert vocabulary(chunks(docs), TOKENIZER).count() < 5000


def test_steps_over_the_vocabulary_keep_one_python_worker_a_task(spark):
    """Two Python steps in one stage hold two workers for each task at once."""
    docs = spark.createDataFrame([(1, "one two", False)], "doc_id long, text string, held boolean")
    words = different_words(staged(vocabulary(staged(chunks(docs), "chunks"), TOKENIZER), "vocabulary"))
    plan = words._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in plan
    firsts, _, different = count_ids(words, 60_000)
    assert (firsts.sum(), different) == (2, 2)


def test_held_out_documents_are_more_probable_than_by_word_counts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    got = scored(docs).collect()
    assert_counts(got, plain_counts([(r["doc_id"], r["text"]) for r in docs.collect()]))
    held = [r for r in got if r["held_out"]]
    gain = sum(r["score"] - r["base_score"] for r in held) / sum(r["n_tokens"] for r in held)
    assert gain > 0


def test_positions_see_only_earlier_ones_of_their_text():
    draw = np.random.default_rng(1)
    p = attention.new_params(50, np.full(9, 1 / 9), 0)
    p["out"] = draw.standard_normal(p["out"].shape).astype("f4")
    lengths = np.array([40, 1, 23])
    at, size = attention.blocks_of(lengths)
    seen, wanted = np.zeros((size, 2), np.int16), np.zeros(size, np.int16)
    seen[at], wanted[at] = draw.integers(1, 50, (len(at), 2)), draw.integers(0, 9, len(at))
    scores = attention.class_scores(p, seen, wanted)[at]
    changed = seen.copy()
    changed[at[30:]] = 1
    assert np.allclose(attention.class_scores(p, changed, wanted)[at][:30], scores[:30], atol=1e-5)
    alone, size = attention.blocks_of(lengths[2:])
    one, target = np.zeros((size, 2), np.int16), np.zeros(size, np.int16)
    one[alone], target[alone] = seen[at[41:]], wanted[at[41:]]
    assert np.allclose(attention.class_scores(p, one, target)[alone], scores[41:], atol=1e-5)
    every = sum(10 ** attention.class_scores(p, seen, np.full_like(wanted, k))[at].astype(float) for k in range(9))
    assert np.allclose(every, 1, atol=1e-4)


def test_gradients_are_those_of_the_loss():
    draw = np.random.default_rng(0)
    p = {k: draw.standard_normal(v.shape) / 3 for k, v in attention.new_params(20, np.full(7, 1 / 7), 0).items()}
    n = attention.BLOCK * 5
    seen, wanted, real = draw.integers(0, 20, (n, 2)), draw.integers(0, 7, n), draw.random(n) < 0.8

    def loss(q):
        scores = attention._forward(q, seen)[-1]
        chosen = np.log(scores[np.arange(len(scores)), wanted[attention.BLOCK:]] / scores.sum(axis=1))
        return -(chosen * real[attention.BLOCK:]).sum() / real[attention.BLOCK:].sum()

    found = attention.gradients(p, seen, wanted, real)
    for k, v in p.items():
        at = tuple(s // 3 for s in v.shape)
        moved = [{**p, k: v + step * (np.arange(v.size).reshape(v.shape) == np.ravel_multi_index(at, v.shape))}
                 for step in (1e-5, -1e-5)]
        assert found[k][at] == pytest.approx((loss(moved[0]) - loss(moved[1])) / 2e-5, rel=1e-3, abs=1e-7)
