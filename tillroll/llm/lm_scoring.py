"""Scoring texts by a language model trained on the corpus itself.

A text is a sequence of words and one end.  Words are known to the model by
their subword ids.  The attention model (``tillroll.llm.attention``) reads the
first and last id of the words before and predicts the class of the next
word's first id.  Within its class a word's chance comes from the corpus: its
share of the class's words, with room for new words as large as the share of
words seen once, and a new word's chance is that of its subword ids, one after
the other.  So every text has a probability, whatever words it holds.

The corpus is cut into chunks of some megabytes.  Each chunk holds its
different words once, so only those travel to the corpus-wide word counts and
back, not every occurrence.  They are dealt by hash and travel packed, since a
row for each would take several times the room of the word.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import attention
from tillroll.llm.common import key_runs, run_bounds, staged, text_slices
from tillroll.llm.token_alignment import byte_level_encoding, byte_level_tokens

CHUNK_BYTES = 8 << 20
#: Words are counted in so many parts of the vocabulary, dealt by hash.
PARTS = 4096
#: First ids with a class of their own, and kinds of documents that the other ids are grouped by.
OWN, KINDS = 31, 32
END = 0
CLASSES = 1 + OWN + KINDS
#: Ids with a symbol of their own as input, and with a row of their own in the spelling table.
SYMBOLS, SPELLED = 1024, 1024
#: Attention learns in so many rounds, each from its own part of the training documents.
ROUNDS = 3
#: Parameters travel as multiples of this, so that their sums don't depend on the order.
FINE = 2.0 ** -24


def _squeezed(codes: np.ndarray) -> bytes:
    """32-bit numbers compressed with their lowest bytes first, then the next
    ones and so on, since small numbers then leave long stretches of zeros."""
    return pa.compress(codes.astype("<i4").view("u1").reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _restored(data: bytes, n: int) -> np.ndarray:
    planes = pa.decompress(data, 4 * n, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, "u1").reshape(4, n).T).view("<i4").ravel()


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of the ``values`` between each two neighbouring ``bounds``."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _ids(data: bytes, n: int) -> np.ndarray:
    """``n`` subword ids from bytes; their width follows from the vocabulary."""
    return np.frombuffer(data, f"<u{len(data) // n}" if n else "<u4").astype(np.int32)


def chunks(docs: DataFrame) -> DataFrame:
    """One row per chunk of ``docs`` (doc_id, text, held): its documents with
    their numbers of words, the word at each place as a number, the different
    words by parts of the vocabulary, joined by spaces, and how often each
    occurs in documents that aren't held out."""
    def chunk(docs: pa.RecordBatch) -> pa.RecordBatch:
        parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(docs["text"], "")))
        of = pc.list_parent_indices(parts)
        words = parts.flatten()
        real = pc.not_equal(words, "")
        of, words = of.filter(real).to_numpy(), words.filter(real).dictionary_encode()
        held = docs["held"].to_numpy(zero_copy_only=False)
        part = np.array([zlib.crc32(w) % PARTS for w in words.dictionary.cast(pa.binary()).to_pylist()], np.int64)
        order = np.argsort(part, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        codes = place[words.indices.to_numpy()]
        uses = np.bincount(codes[~held[of]], minlength=len(order)).astype("<i4")
        bounds = np.searchsorted(part[order], np.arange(PARTS + 1))
        by_part = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words.dictionary.take(pa.array(order)))
        one = lambda values: pa.ListArray.from_arrays([0, len(values)], values)
        return pa.RecordBatch.from_pydict({
            "chunk": [uuid.uuid4().int >> 65], "doc_id": one(docs["doc_id"]), "held": one(docs["held"]),
            "n": one(pa.array(np.bincount(of, minlength=len(held)))), "codes": [_squeezed(codes)],
            "words": one(pc.binary_join(by_part, " ")), "uses": one(_packed(uses, bounds))})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(chunk, text_slices(batches, most_bytes=CHUNK_BYTES))  # keeps nothing of earlier chunks

    return docs.mapInArrow(cut, "chunk long, doc_id array<long>, held array<boolean>, n array<long>, codes binary, "
                                "words array<string>, uses array<binary>")


@lru_cache(maxsize=1)
def _encoding(path: str):
    return byte_level_encoding(byte_level_tokens(path))


def vocabulary(parts: DataFrame, tokenizer_file: str) -> DataFrame:
    """A row per chunk and part of the vocabulary, with arrays as bytes: for
    each of its words the occurrences in all training documents (``count``),
    the subword ids of a space and the word (``ids``), and how many these are
    (``sizes``).  One row of each part has the same of all its different words
    in ``all_count``, ``all_ids`` and ``all_sizes``."""
    columns = ("count", "ids", "sizes", "all_count", "all_ids", "all_sizes")
    kind = np.uint16 if len(byte_level_tokens(tokenizer_file)) <= 1 << 16 else np.uint32

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(tokenizer_file).encode_ordinary
        for run in key_runs(batches, ["part"]):
            bounds = run_bounds(run["part"].to_numpy())
            for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                rows = run.slice(start, stop - start)
                lists = pa.concat_arrays(pc.split_pattern(rows["words"], " ").chunks)
                words = lists.flatten().dictionary_encode()
                at, ends = words.indices.to_numpy(), np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))
                uses = np.frombuffer(b"".join(rows["uses"].to_pylist()), "<i4")
                count = np.bincount(at, uses, len(words.dictionary)).astype("<i8")
                spelled = [encode(" " + w) for w in words.dictionary.to_pylist()]
                sizes = np.array(list(map(len, spelled)), "<i4")
                ids = np.fromiter(chain.from_iterable(spelled), kind, int(sizes.sum()))
                id_ends = np.append(0, np.cumsum(sizes[at]))
                own = np.repeat((np.cumsum(sizes) - sizes)[at] - id_ends[:-1], sizes[at]) + np.arange(id_ends[-1])
                once = [pa.array([v.tobytes(), *[None] * (len(rows) - 1)], pa.binary()) for v in (count, ids, sizes)]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.concat_arrays(rows[c].chunks) for c in ("chunk", "part")), _packed(count[at], ends),
                     _packed(ids[own], id_ends[ends]), _packed(sizes[at], ends), *once], ["chunk", "part", *columns])

    places = parts.select("chunk", F.posexplode(F.arrays_zip("words", "uses")).alias("part", "w"))
    return (places.select("chunk", "part", "w.words", "w.uses").where("words != ''")
            .repartition("part").sortWithinPartitions("part")
            .mapInArrow(spell, "chunk long, part int, " + ", ".join(f"{c} binary" for c in columns)))


def different_words(places: DataFrame) -> DataFrame:
    """What ``vocabulary`` knows of each different word of the corpus."""
    return places.where("all_count is not null").select("all_count", "all_ids", "all_sizes")


def _word_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Counts, subword ids and where each word's ids start, from rows of
    ``different_words``.  Steps over these rows unpack them themselves, since
    a step of its own would keep a second Python worker beside each task's."""
    for batch in batches:
        if batch.num_rows:
            count, ids, sizes = (b"".join(batch[c].to_pylist()) for c in ("all_count", "all_ids", "all_sizes"))
            starts = np.append(0, np.cumsum(np.frombuffer(sizes, "<i4")))
            yield np.frombuffer(count, "<i8"), _ids(ids, int(starts[-1])), starts


def with_vocabulary(parts: DataFrame, places: DataFrame) -> DataFrame:
    """``parts`` with the counts, the ids and the numbers of ids of each
    chunk's words, in their order, as bytes.

    A chunk's rows meet in one task sorted, and are joined there one chunk at
    a time, so that no task holds the words of several chunks."""
    own, words = ("doc_id", "held", "n", "codes"), ("count", "ids", "sizes")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in key_runs(batches, ["chunk"]):
            bounds = run_bounds(run["chunk"].to_numpy())
            for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                first, rest = run.slice(start, 1), run.slice(start + 1, stop - start - 1)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.concat_arrays(first[c].chunks) for c in ("chunk", *own)),
                     *(pa.array([b"".join(rest[c].to_pylist())], pa.binary()) for c in words)], ["chunk", *own, *words])

    rows = (parts.select("chunk", F.lit(-1).alias("part"), *own)
            .unionByName(places.select("chunk", "part", *words), allowMissingColumns=True))
    return (rows.repartition("chunk").sortWithinPartitions("chunk", "part")
            .mapInArrow(join, "chunk long, doc_id array<long>, held array<boolean>, n array<long>, codes binary, "
                              + ", ".join(f"{c} binary" for c in words)))


@dataclass
class Classes:
    """What the subword ids mean to the model, by id; all sizes follow from
    the tokenizer's vocabulary."""

    first: np.ndarray  # class as the first id of a word
    symbol: np.ndarray  # symbol as input
    row: np.ndarray  # row of the spelling table


@dataclass
class Chunk:
    """A chunk's documents and words as arrays."""

    doc_id: pa.Array
    held: np.ndarray
    n: np.ndarray
    codes: np.ndarray
    count: np.ndarray
    ids: np.ndarray
    starts: np.ndarray

    @classmethod
    def rows(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                n = row["n"].flatten().to_numpy()
                codes = _restored(row["codes"][0].as_py(), int(n.sum()))
                count, ids, sizes = (row[c][0].as_py() for c in ("count", "ids", "sizes"))
                count, sizes = np.frombuffer(count, "<i8"), np.frombuffer(sizes, "<i4")
                ids = _ids(ids, int(sizes.sum()))
                yield cls(row["doc_id"].flatten(), row["held"].flatten().to_numpy(zero_copy_only=False),
                          n, codes, count, ids, np.append(0, np.cumsum(sizes)))

    def laid_out(self, classes: Classes, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Input symbols, wanted classes and marks of real positions of the
        chosen documents as a row of blocks, and where their tokens are in it."""
        first, last = self.ids[self.starts[:-1]], self.ids[self.starts[1:] - 1]
        n = self.n[docs]
        tokens = self.codes[np.repeat(np.isin(np.arange(len(self.n)), docs), self.n)]
        at, size = attention.blocks_of(n + 1)
        ends = np.cumsum(n + 1) - 1
        is_word = np.ones(len(at), bool)
        is_word[ends] = False
        seen, wanted, real = np.zeros((size, 2), np.int16), np.full(size, END, np.int16), np.zeros(size, bool)
        words = at[is_word]
        wanted[words] = classes.first[first[tokens]]
        seen[words + 1, 0], seen[words + 1, 1] = classes.symbol[first[tokens]], classes.symbol[last[tokens]]
        real[at] = True
        return seen, wanted, real, at


def _sums(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys and their summed values of (key, n); the keys must be bounded."""
    found = rows.groupBy("key").agg(F.sum("n").alias("n")).toPandas()
    return found["key"].to_numpy(np.int64), found["n"].to_numpy(np.int64)


def _dense(rows: DataFrame, size: int) -> np.ndarray:
    keys, n = _sums(rows)
    out = np.zeros(size, np.int64)
    out[keys] = n
    return out


def count_ids(words: DataFrame, n_ids: int) -> tuple[np.ndarray, np.ndarray, int]:
    """By subword id, the uses of training words that it begins and the
    different words that hold it; and the number of different training words."""
    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for count, ids, starts in _word_arrays(batches):
            n = np.concatenate([np.bincount(ids[starts[:-1]], count, n_ids), np.bincount(ids, minlength=n_ids), [(count > 0).sum()]])
            keys = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"key": keys, "n": n[keys].astype(np.int64)})

    found = _dense(words.mapInArrow(uses, "key long, n long"), 2 * n_ids + 1)
    return found[:n_ids], found[n_ids:-1], int(found[-1])


def learn_classes(corpus: DataFrame, firsts: np.ndarray, pieces: np.ndarray) -> Classes:
    """Group subword ids, given how often they begin words and how many words
    hold them: the most frequent first ids have a class of their own, and the
    others go by the kind of document that holds them more often than others
    do.  A document's kind is the frequent id it is richest in."""
    n_ids = len(firsts)
    common = np.argsort(-firsts, kind="stable")
    marks = common[:KINDS]
    share = np.maximum(firsts[marks], 1) / max(1, firsts.sum())

    def kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(n_ids, KINDS)
        place[marks] = np.arange(KINDS)
        for c in Chunk.rows(batches):
            first, doc = c.ids[c.starts[:-1]][c.codes], np.repeat(np.arange(len(c.n)), c.n)
            held = c.held[doc]
            found = np.bincount(doc * (KINDS + 1) + place[first], minlength=len(c.n) * (KINDS + 1)).reshape(-1, KINDS + 1)
            expected = c.n[:, None] * share
            kind = ((found[:, :KINDS] - expected) / np.sqrt(expected + 1)).argmax(axis=1)
            keys, n = np.unique((first * KINDS + kind[doc])[~held], return_counts=True)
            yield pa.RecordBatch.from_pydict({"key": keys.astype(np.int64), "n": n})

    by_kind = _dense(corpus.mapInArrow(kinds, "key long, n long"), n_ids * KINDS).reshape(n_ids, KINDS)
    lift = by_kind / np.maximum(by_kind.sum(axis=0), 1)
    first = 1 + OWN + lift.argmax(axis=1)
    first[common[:OWN]] = 1 + np.arange(OWN)
    symbol = first.copy()  # rarer ids share a symbol by class
    symbol[common[:SYMBOLS - CLASSES]] = CLASSES + np.arange(SYMBOLS - CLASSES)
    row = np.arange(n_ids) % (SPELLED // 2)
    row[np.argsort(-pieces, kind="stable")[:SPELLED // 2]] = SPELLED // 2 + np.arange(SPELLED // 2)
    return Classes(first.astype(np.int16), symbol.astype(np.int16), row)


@dataclass
class WordChances:
    """Chances of words within the class of their first id, from counts over
    the whole training vocabulary."""

    class_total: np.ndarray
    new_share: np.ndarray  # room for words that the training documents don't hold
    first: np.ndarray  # of an id as the first of a new word, within its class
    follow: np.ndarray  # of the next row of the spelling table or the word's end, by row
    within: np.ndarray  # of an id within its row

    def log10(self, c: Chunk, classes: Classes) -> np.ndarray:
        """For each word of the chunk."""
        spelled = np.log10(self.within[c.ids])
        row = classes.row[c.ids]
        after = np.append(row[1:], SPELLED)
        after[c.starts[1:] - 1] = SPELLED
        spelled[c.starts[:-1]] = np.log10(self.first[c.ids[c.starts[:-1]]])
        spelled += np.log10(self.follow[row, after])
        new = 10.0 ** np.add.reduceat(spelled, c.starts[:-1]) if len(c.count) else np.zeros(0)
        k = classes.first[c.ids[c.starts[:-1]]]
        known = c.count / np.maximum(self.class_total[k], 1)
        # Very long new words underflow; their logarithm doesn't.
        new_log = np.add.reduceat(spelled, c.starts[:-1]) if len(c.count) else new
        return np.where(c.count > 0, np.log10(np.maximum((1 - self.new_share[k]) * known + self.new_share[k] * new, 1e-300)),
                        np.log10(self.new_share[k]) + new_log)


def learn_words(words: DataFrame, classes: Classes, n_ids: int) -> WordChances:
    """Count the training vocabulary: uses and single uses per class, and over
    its different words the first ids, the later ids and what follows what."""
    width = SPELLED + 1
    parts = np.cumsum([0, CLASSES, CLASSES, n_ids, n_ids, SPELLED * width])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, ids, starts in _word_arrays(batches):
            trained = n > 0
            ids, n = ids[np.repeat(trained, np.diff(starts))], n[trained]
            if not len(n):
                continue
            starts = np.append(0, np.cumsum(np.diff(starts)[trained]))
            first = ids[starts[:-1]]
            after = np.append(classes.row[ids[1:]], SPELLED)
            after[starts[1:] - 1] = SPELLED
            later = np.ones(len(ids), bool)
            later[starts[:-1]] = False
            k = classes.first[first].astype(np.int64)
            keys = np.concatenate([parts[0] + k, parts[1] + k[n == 1], parts[2] + first, parts[3] + ids[later],
                                   parts[4] + classes.row[ids] * width + after])
            values = np.concatenate([n, np.ones(len(keys) - len(n), np.int64)])
            different, at = np.unique(keys, return_inverse=True)
            yield pa.RecordBatch.from_pydict({"key": different, "n": np.bincount(at, values).astype(np.int64)})

    table = _dense(words.mapInArrow(count, "key long, n long"), int(parts[-1]))
    total, single, first, later, follow = (table[s:e] for s, e in zip(parts, parts[1:]))
    shared = lambda n, group, groups: (n + 0.01) / np.bincount(group, n + 0.01, groups)[group]
    follow = follow.reshape(SPELLED, width)
    overall = (follow.sum(axis=0) + 1) / (follow.sum() + width)
    return WordChances(total, (single + 1) / (total + 2), shared(first, classes.first, CLASSES),
                       (follow + 20 * overall) / (follow.sum(axis=1, keepdims=True) + 20), shared(later, classes.row, SPELLED))


def learn_attention(corpus: DataFrame, classes: Classes, class_shares: np.ndarray, seed: int = 11) -> attention.Params:
    """Train the attention model in rounds.  In each, every chunk goes on from
    the common parameters with the next part of its documents, and the results
    are averaged by their numbers of positions.  The parts together are all
    training documents."""
    params = attention.new_params(SYMBOLS, class_shares, seed)
    for turn in range(ROUNDS):
        def train(batches: Iterator[pa.RecordBatch], start=params, turn=turn) -> Iterator[pa.RecordBatch]:
            weight, total = 0, np.zeros(sum(v.size for v in start.values()), np.int64)
            for c in Chunk.rows(batches):
                mine = np.cumsum(~c.held) % ROUNDS == turn
                docs = np.flatnonzero(mine & ~c.held)
                if len(docs):
                    seen, wanted, real, _ = c.laid_out(classes, docs)
                    end = attention.trained(start, seen, wanted, real, rate=0.01)
                    flat = np.concatenate([end[k].ravel() for k in start]).astype(np.float64)
                    weight += int(real.sum())
                    total += int(real.sum()) * np.rint(flat / FINE).astype(np.int64)
            if weight:
                yield pa.RecordBatch.from_pydict({"weight": pa.array([weight]), "part": pa.array([total])})

        rows = corpus.mapInArrow(train, "weight long, part array<long>")
        mean = (rows.select("weight", F.posexplode("part").alias("at", "v")).groupBy("at")
                .agg((F.sum(F.col("v").cast("decimal(20,0)")) / F.sum("weight")).cast("double").alias("v"))
                .toPandas().sort_values("at")["v"].to_numpy(np.float64) * FINE)
        if len(mean):
            cuts = np.cumsum([v.size for v in params.values()])[:-1]
            params = {k: part.reshape(v.shape).astype(np.float32) for (k, v), part in zip(params.items(), np.split(mean, cuts))}
    return params


def score_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)
    per document of ``docs`` (doc_id, text, held): its words and end, those
    that the training documents hold, the latter's total of tokens, and the
    log10 probability of the text by word counts with one added to each and by
    the model.  Documents marked ``held`` are scored but not learned from.

    ASCII capitals count as small letters.  Null and empty texts consist of
    their end.  Repeated rows are documents of their own; a null mark counts as
    not held out.  Further columns are ignored.  The tokenizer's file must lie
    at the same path on every executor.
    """
    n_ids = len(byte_level_tokens(tokenizer_file))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("held", F.lit(False)).alias("held"))
    parts = staged(chunks(rows), "chunks")
    places = staged(vocabulary(parts, tokenizer_file), "vocabulary")
    corpus = staged(with_vocabulary(parts, places), "corpus")
    words = different_words(places)
    n_ends = parts.select(F.sum(F.size(F.filter("held", lambda h: ~h)))).first()[0] or 0
    firsts, pieces, different = count_ids(words, n_ids)
    train_tokens, different = int(firsts.sum()) + n_ends, different + (n_ends > 0)

    classes = learn_classes(corpus, firsts, pieces)
    chances = learn_words(words, classes, n_ids)
    totals = chances.class_total.copy()
    totals[END] = n_ends
    params = learn_attention(corpus, classes, (totals + 1) / (totals + 1).sum())

    def base_of(count: np.ndarray | int) -> np.ndarray:
        return np.log10((count + 1) / (train_tokens + different + 1))

    def scored(c: Chunk) -> pa.RecordBatch:
        seen, wanted, _, at = c.laid_out(classes, np.arange(len(c.n)))
        by_class = attention.class_scores(params, seen, wanted)[at].astype(np.float64)
        del seen, wanted, at
        ends, sums = np.cumsum(c.n), np.zeros(len(c.codes) + 1)

        def by_document(of_word: np.ndarray) -> np.ndarray:
            np.cumsum(of_word[c.codes], out=sums[1:])
            return sums[ends] - sums[ends - c.n]

        known, base, within = map(by_document, (c.count > 0, base_of(c.count), chances.log10(c, classes)))
        return pa.RecordBatch.from_arrays(
            [c.doc_id, pa.array(c.held), pa.array(c.n + 1), pa.array(np.rint(known).astype(np.int64) + (n_ends > 0)),
             pa.array(np.full(len(c.n), train_tokens)), pa.array(base + base_of(n_ends)),
             pa.array(within + np.add.reduceat(by_class, ends - c.n + np.arange(len(c.n))))],
            ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(scored, Chunk.rows(batches))

    return corpus.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                    "base_score double, score double")
