"""Removal of word passages that occur more than once in a corpus.

The suffixes of all texts are dealt to subtrees by prefix and every subtree
is searched on its own for internal nodes at least ``window`` words deep: the
suffixes below such a node share their first ``window`` words, which makes
them part of a maximal repeat.

* The prefix that names a suffix's subtree is the ``PREFIX``-word run with
  the smallest hash among the first ``window`` words.  Neighbouring suffixes
  mostly share it, so they travel as one row.
* Prefixes are of variable length.  Those that more suffixes share than one
  task should hold are extended to the whole window.  The list of them is
  bounded: a prefix is on it only if it holds more than a fixed share of all
  rows.
* Repeats inside one batch of texts are settled there.  Each distinct suffix
  leaves a batch once, so even a passage of every document puts few rows into
  one subtree.

Suffixes are compared by hashes of their words: 64 bits for the prefix and 48
for the window, or 112 bits for the window where the prefix was extended.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import key_runs, run_bounds, staged

PREFIX = 8
WORDS_AT_ONCE = 1_000_000
HASH_BYTES = 6
BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts, and each text's number of words."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    owner, flat = pc.list_parent_indices(words), words.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    coded = flat.filter(real).dictionary_encode()
    known = np.fromiter((xxhash.xxh64_intdigest(w) for w in coded.dictionary.cast(pa.large_binary()).to_pylist()),
                        np.uint64, len(coded.dictionary))
    counts = np.bincount(owner.filter(real).to_numpy(), minlength=len(texts))
    return known[coded.indices.to_numpy()], counts


def _rolled(hashes: np.ndarray, length: int, base: np.ndarray) -> np.ndarray:
    """Hash of every run of ``length`` words, built by doubling run lengths."""
    total, done, power, step, scale = None, 0, None, hashes, base
    size = 1
    while size <= length:
        if length & size:
            if total is None:
                total, done, power = step, size, scale
            else:
                n = min(len(step), max(len(total) - size, 0))
                total, done, power = step[:n] * power + total[size:size + n], done + size, power * scale
        n = max(len(step) - size, 0)
        step, scale, size = step[:n] * scale + step[size:size + n], scale * scale, 2 * size
    return total


def _windowed_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]) if len(values) > size else values[:0], 2 * size
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if 0 < rest < len(values) else values[:0] if rest else values


def _suffixes(hashes: np.ndarray, counts: np.ndarray, window: int):
    """Of every suffix with ``window`` words or more: its text's index, its
    word offset, its prefix and two hashes of its first ``window`` words."""
    ends = np.cumsum(counts)
    owner = np.repeat(np.arange(len(counts)), counts)
    offset = np.arange(len(hashes)) - np.repeat(ends - counts, counts)
    whole = np.flatnonzero(offset + window <= np.repeat(counts, counts))
    if not len(whole):
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 3
    prefix = min(PREFIX, window)
    lowest = _windowed_min(_mixed(_rolled(hashes, prefix, BASES[:1])), window - prefix + 1)
    first, second = (_mixed(_rolled(hashes, window, b)) for b in (BASES[:1], BASES[1:]))
    return owner[whole], offset[whole], lowest[whole], first[whole], second[whole]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``WORDS_AT_ONCE`` words, or one
    longer text."""
    for batch in batches:
        weight = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = weight[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(weight, before + 6 * WORDS_AT_ONCE)))
            yield batch.slice(at, end - at)
            at = end


def _spans(starts: np.ndarray) -> bytes:
    """Sorted window starts as (first, last) pairs of neighbouring starts."""
    new = np.flatnonzero(np.diff(starts, prepend=-2) != 1)
    return np.stack([starts[new], starts[np.append(new[1:], len(starts)) - 1]], axis=1).astype("<i8").tobytes()


def _marked(doc: np.ndarray, sig: np.ndarray, start: np.ndarray) -> dict[str, list]:
    """One row of spans per text that holds repeated windows."""
    order = np.lexsort((start, sig, doc))
    doc, sig, start = doc[order], sig[order], start[order]
    bounds = run_bounds(doc, sig)
    return {"doc": doc[bounds[:-1]], "sig": sig[bounds[:-1]],
            "spans": [_spans(np.unique(start[a:b])) for a, b in zip(bounds, bounds[1:])]}


def _frequent_prefixes(docs: DataFrame, window: int, least: int) -> np.ndarray:
    """Prefixes that name more than ``least`` rows, and more than one in
    100,000 of all rows; so there are fewer than 100,000 of them."""
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            owner, _, lowest, _, _ = _suffixes(*_word_hashes(batch.column("text")), window)
            found, n = np.unique(lowest[run_bounds(owner, lowest)[:-1]], return_counts=True)
            yield pa.record_batch({"prefix": found.view(np.int64), "n": n.astype(np.int64)})

    counts = staged(docs.select("text").mapInArrow(prefixes, "prefix long, n long")
                    .groupBy("prefix").agg(F.sum("n").alias("n")).where(F.col("n") > 1), "prefixes")
    total = counts.agg(F.sum("n")).first()[0] or 0
    rows = counts.where(F.col("n") > max(least, total // 100_000)).select("prefix").collect()
    return np.sort(np.array([r[0] for r in rows], np.int64)).view(np.uint64)


def repeated_windows(docs: DataFrame, window: int, most_in_subtree: int = 1000) -> DataFrame:
    """(doc, sig, spans): where windows start whose words also start
    elsewhere, per text; ``docs`` has the columns doc, sig and text."""
    frequent = _frequent_prefixes(docs, window, most_in_subtree)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            docs_, sigs = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "sig"))
            owner, start, prefix, first, second = _suffixes(*_word_hashes(batch.column("text")), window)
            if not len(owner):
                continue
            order = np.argsort(first, kind="stable")
            bounds = run_bounds(first[order], second[order])
            many = np.repeat(np.diff(bounds) > 1, np.diff(bounds))
            here = order[many]
            if len(here):
                found = _marked(docs_[owner[here]], sigs[owner[here]], start[here])
                yield _dealt(found["doc"], found["sig"], _mixed(found["doc"].astype(np.uint64)),
                             np.full(len(found["doc"]), -1), pa.array(found["spans"], pa.binary()))
            once = np.sort(order[bounds[:-1]])
            owner, start, prefix, first, second = (x[once] for x in (owner, start, prefix, first, second))
            at = np.minimum(np.searchsorted(frequent, prefix), max(len(frequent) - 1, 0))
            extended = frequent[at] == prefix if len(frequent) else np.zeros(len(prefix), bool)
            key = np.where(extended, second, prefix)
            new = run_bounds(owner, key, start - np.arange(len(start)))
            tails = np.ascontiguousarray(first.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
            binary = pa.Array.from_buffers(pa.binary(), len(new) - 1, [
                None, pa.py_buffer((new * HASH_BYTES).astype(np.int32)), pa.py_buffer(tails)])
            head = new[:-1]
            yield _dealt(docs_[owner[head]], sigs[owner[head]], key[head], start[head], binary)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_runs(batches, ("key",)):
            done = pc.less(table.column("start"), 0)
            settled, table = table.filter(done), table.filter(pc.invert(done))
            if settled.num_rows:
                yield from settled.select(["doc", "sig", "tails"]).rename_columns(["doc", "sig", "spans"]).to_batches()
            keys = table.column("key").to_numpy()
            bounds = run_bounds(keys)
            shared = np.repeat(np.diff(bounds) > 1, np.diff(bounds))
            table, keys = table.filter(pa.array(shared)), keys[shared]
            if not table.num_rows:
                continue
            sizes = pc.binary_length(table.column("tails")).to_numpy() // HASH_BYTES
            raw = np.frombuffer(b"".join(table.column("tails").to_pylist()), np.uint8).reshape(-1, HASH_BYTES)
            tails = np.zeros((len(raw), 8), np.uint8)
            tails[:, :HASH_BYTES] = raw
            row = np.repeat(np.arange(len(sizes)), sizes)
            tail, key = tails.view("<u8").ravel(), keys[row]
            start = (table.column("start").to_numpy()[row]
                     + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes))
            order = np.lexsort((tail, key))
            nodes = run_bounds(key[order], tail[order])
            deep = order[np.repeat(np.diff(nodes) > 1, np.diff(nodes))]
            if len(deep):
                found = _marked(table.column("doc").to_numpy()[row[deep]], table.column("sig").to_numpy()[row[deep]],
                                start[deep])
                yield pa.record_batch({"doc": found["doc"], "sig": found["sig"],
                                       "spans": pa.array(found["spans"], pa.binary())})

    return (docs.mapInArrow(deal, "doc long, sig long, key long, start long, tails binary")
            .repartition("key").sortWithinPartitions("key")
            .mapInArrow(search, "doc long, sig long, spans binary"))


def _dealt(doc, sig, key, start, tails) -> pa.RecordBatch:
    return pa.record_batch({"doc": doc, "sig": sig, "key": np.ascontiguousarray(key).view(np.int64),
                            "start": np.asarray(start, np.int64), "tails": tails})


def without_spans(text: str | None, spans: list[bytes] | None, window: int) -> tuple[int, int, str]:
    """Number of words, number removed, and the kept words joined by spaces."""
    words = text.encode().split() if text else []
    if spans is None or not len(spans):
        return len(words), 0, b" ".join(words).decode()
    edge = np.zeros(len(words) + 1, np.int64)
    pairs = np.frombuffer(b"".join(spans), "<i8").reshape(-1, 2)
    np.add.at(edge, pairs[:, 0], 1)
    np.add.at(edge, pairs[:, 1] + window, -1)
    keep = np.cumsum(edge[:-1]) == 0
    kept = [words[i] for i in np.flatnonzero(keep)]
    return len(words), len(words) - len(kept), b" ".join(kept).decode()


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row of ``docs``.

    Every word goes that lies in a run of ``window`` words which also starts
    anywhere else in the corpus, the same document included; the first
    occurrence goes too.  Runs are judged on the texts as given.  The kept
    words are joined by single spaces.  Null and blank texts have no words.
    Repeated rows are occurrences of their own, and rows without ``doc_id``
    take part like any other.  Other columns are ignored.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc"),
                       F.xxhash64("doc_id", "text").alias("sig"))
    marks = (repeated_windows(rows.select("doc", "sig", "text"), window)
             .groupBy("doc", "sig").agg(F.collect_list("spans").alias("spans")))

    @F.pandas_udf("n_words long, n_removed long, text string")
    def kept(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without_spans(t, s, window) for t, s in zip(texts, spans)],
                            columns=["n_words", "n_removed", "text"])

    return (rows.join(marks, ["doc", "sig"], "left")
            .select("doc_id", kept("text", "spans").alias("kept")).select("doc_id", "kept.*"))
