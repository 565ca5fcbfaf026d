"""Token alignment against encoding whole texts and comparing end offsets as sets."""

from __future__ import annotations

import hashlib
import os
import subprocess
import sys
from collections import Counter
from itertools import accumulate

from corpus_rows import SCHEMA, bag, corpus
from hypothesis import given
from hypothesis import strategies as st

from tillroll.llm.token_alignment import align_tokenizers, aligned_groups, byte_level_tokens, piece_tokens

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(rows: list[tuple]) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    a_bytes, b_bytes = byte_level_tokens(FILES[0]), piece_tokens(b)
    found, counts = [], Counter()
    for doc_id, text in rows:
        x, y = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        if not b"".join(a_bytes[t] for t in x) == b"".join(b_bytes[t] for t in y) == (" " + (text or "")).encode():
            found.append((doc_id, [], [], [], []))
            continue
        ends_x, ends_y = (list(accumulate(len(v[t]) for t in ids)) for v, ids in ((a_bytes, x), (b_bytes, y)))
        both, groups, i, j = sorted({*ends_x} & {*ends_y}), [], 0, 0
        for end in both:
            m, n = ends_x.index(end, i) + 1, ends_y.index(end, j) + 1
            groups.append((x[i:m], y[j:n]))
            i, j = m, n
        links = [(g[0][-1], g[1][-1]) for g in groups]
        counts.update(links)
        found.append((doc_id, x, y, groups, links))
    most = Counter()
    for (_, t), n in counts.items():
        most[t] = max(most[t], n)
    line = lambda groups: ";".join(f"{','.join(map(str, g))}|{','.join(map(str, h))}" for g, h in groups)
    return [(d, len(x), len(y), len(g), len(k), sum(counts[p] == most[p[1]] for p in k), sum(counts[p] for p in k),
             hashlib.sha256(line(g).encode()).hexdigest() if g else "") for d, x, y, g, k in found]


def test_alignment_is_that_of_whole_texts(spark):
    # Made-up texts with white space, marks of special tokens and characters outside the vocabularies.
    odd = ["  two  spaces ", " ", "   ", "a\n b", "a \n\n  b\tc  d  e", "x<|endoftext|> y <0x41>", "it's we'll", "▁",
           "王芳 和 朋友", "é ́x ﬁn ½", "\U0001f600 \U0001f469‍\U0001f680", "a\x00b \x1c c", "12 000,5 $$$", "\r\n x \u0085 y", "﻿b",
           "tail \n"]
    rows = corpus() + [(5000 + i, t, None, None, None, None, None) for i, t in enumerate(odd)]
    got = align_tokenizers(spark.createDataFrame(rows, SCHEMA).repartition(5), *FILES)
    assert bag(got.collect()) == bag(plain_alignment([r[:2] for r in rows]))
    assert align_tokenizers(spark.createDataFrame([], SCHEMA), *FILES).collect() == []


BOOKS_LEFT = """
import sys
import pyarrow as pa
from pyspark.sql import SparkSession
from tillroll.llm.token_alignment import align_tokenizers, piece_book
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())
print(align_tokenizers(spark.createDataFrame([(1, "one text")], "doc_id long, text string"), *sys.argv[2:]).collect())
held = lambda batches: (pa.RecordBatch.from_pydict({"n": [piece_book.cache_info().currsize]}) for _ in batches)
print("held", spark.range(1).mapInArrow(held, "n long").first()[0])
"""


def test_workers_give_up_the_tokenizers_before_links_are_judged(tmp_path):
    done = subprocess.run([sys.executable, "-c", BOOKS_LEFT, str(tmp_path), *FILES], capture_output=True, text=True, check=True)
    assert done.stdout.split("held")[-1].strip() == "0"


@given(st.lists(st.integers(1, 60), unique=True), st.lists(st.integers(1, 60), unique=True))
def test_groups_end_at_the_shared_offsets(a, b):
    a, b = sorted({*a, 61}), sorted({*b, 61})
    assert [(a[i - 1], b[j - 1]) for i, j in aligned_groups(a, b).tolist()] == [(x, x) for x in a if x in b]
