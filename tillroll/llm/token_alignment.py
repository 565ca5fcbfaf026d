"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut a text at many of the same byte offsets.  The tokens
between two shared offsets form a group, mostly of one token each.  The end
offsets of both sides are compared at the current shift between their
indexes: stretches of one-to-one groups are probed in steps that double and
jumped over whole.  Where the ends differ, the side that is behind moves on
until both meet again, which gives one irregular group and the new shift.

The last tokens of a group end together and are linked.  One of the two byte
strings is then a suffix of the other, so the number of different linked
pairs is bounded by the vocabularies, whatever the size of the corpus, and
their counts can be sent to every task.

Texts are cut at spaces between other characters, where both tokenizers
always cut too, so each different piece is encoded once per worker and
remembered.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import staged, text_slices

#: White space by any of the definitions that the tokenizers use.
BLANK = r"\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
#: Texts with a space at an end or beside other white space can't be cut at every space.
IRREGULAR = f"^ | $| [{BLANK}]|[{BLANK}] "
#: A piece of such a text ends before the next space that follows a character other than white space.
PIECE = re.compile(r"\s*\S+(?:(?! )\s+\S+)*(?:\s+\Z)?")
#: How byte-level vocabularies cut texts into words before merging bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces that a worker remembers at a time, and those encoded in one go.
MOST_PIECES, BLOCK = 150_000, 4096

COLUMNS = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
           "groups_sha256 string")


def aligned_groups(a: list[int], b: list[int]) -> np.ndarray:
    """Indexes after the last token of each group on both sides, given the
    ascending end offsets of the tokens; the last offsets are equal."""
    runs, i, j = [], 0, 0
    while i < len(a):
        at, shift, step = i, j - i, 1
        while i < len(a) and a[i:i + step] == b[i + shift:i + shift + step]:
            i += step
            step *= 2
        while step > 1 and i < len(a):  # the last probe failed: halve it up to the first difference
            step //= 2
            if a[i:i + step] == b[i + shift:i + shift + step]:
                i += step
        i = min(i, len(a))
        if i > at:
            runs.append((at, shift, i - at))
        j = i + shift
        if i < len(a):
            while a[i] != b[j]:
                if a[i] < b[j]:
                    i += 1
                else:
                    j += 1
            runs.append((i, j - i, 1))
            i, j = i + 1, j + 1
    starts, shifts, sizes = np.array(runs, np.int64).reshape(-1, 3).T
    ends = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(1, sizes.sum() + 1)
    return np.column_stack([ends, ends + np.repeat(shifts, sizes)])


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable
    Latin-1 characters for themselves, the others for letters from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


def byte_level_tokens(path: str) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary; special tokens, which
    texts never contain as such, have none."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    letters, special = byte_letters(), {t["content"] for t in content["added_tokens"]}
    tokens = [b""] * (1 + max(content["model"]["vocab"].values()))
    for word, i in content["model"]["vocab"].items():
        tokens[i] = b"" if word in special else bytes(letters[c] for c in word)
    return tokens


def byte_level_encoding(tokens: list[bytes]):
    """The tokenizer of a byte-level vocabulary whose ids follow the order of its merges."""
    from tiktoken import Encoding

    return Encoding("bytes", pat_str=WORDS, special_tokens={}, mergeable_ranks={t: i for i, t in enumerate(tokens) if t})


def piece_tokens(processor) -> list[bytes]:
    """The bytes of each id of a piece vocabulary with byte fallback."""
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    return [bytes([int(p[3:5], 16)]) if processor.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)]


class PieceBook:
    """What both tokenizers make of the pieces seen so far.  A piece is known
    by its text without the space before it."""

    def __init__(self, byte_level_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor

        tokens = byte_level_tokens(byte_level_file)
        self.a = byte_level_encoding(tokens)
        self.b = SentencePieceProcessor(model_file=piece_file)
        self.b_bytes = piece_tokens(self.b)
        self.lengths = [np.array(list(map(len, t))) for t in (tokens, self.b_bytes)]
        # Each id as text, followed by the mark inside and at the end of a group.
        self.written = [[np.array([f"{i}{mark}" for i in range(len(t))], object) for mark in marks]
                        for t, marks in ((tokens, ",|"), (self.b_bytes, ",;"))]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.texts: list[str] = []
        self.sizes = np.zeros((1024, 2), np.int64)
        self.starts = np.zeros(1025, np.int64)
        self.links = np.zeros(4096, np.int64)

    def numbers(self, pieces: list[str]) -> np.ndarray:
        """The number of each piece; new ones are encoded first."""
        new = list(dict.fromkeys(p for p in pieces if p not in self.known))
        # Only pieces that end in a letter or mark may stand before others.
        whole = [p for p in new if p and not p[-1].isspace()]
        for at in range(0, len(whole), BLOCK):
            self._learn(whole[at:at + BLOCK])
        for p in new:
            if not p or p[-1].isspace():
                self._learn([p])
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def _learn(self, new: list[str]) -> None:
        """Encode pieces as one text.  If a tokenizer changes it, its halves
        are tried, down to the piece that has no tokens for that reason."""
        text = " ".join(new)
        a = self.a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)
        b = self.b.encode(text)  # puts the space before the text itself
        data = (" " + text).encode()
        if b"".join(map(self.b_bytes.__getitem__, b)) != data:
            if len(new) > 1:
                self._learn(new[:len(new) // 2])
                self._learn(new[len(new) // 2:])
            else:
                self._keep(new, np.zeros((1, 2), np.int64), np.zeros(1, np.int64), np.zeros(0, np.int64), [""])
            return
        b = np.array(b, np.int64)
        ends = np.cumsum(self.lengths[0][a])
        groups = aligned_groups(ends.tolist(), np.cumsum(self.lengths[1][b]).tolist())
        stops = np.cumsum([len(p.encode()) + 1 for p in new])
        last = np.searchsorted(ends[groups[:, 0] - 1], stops) + 1  # groups up to the end of each piece
        after = groups[last - 1]

        # The ids of both sides in the order of the written groups.
        in_group = np.diff(groups, axis=0, prepend=0)
        order = [np.arange(len(a)) + np.repeat(groups[:, 1] - in_group[:, 1], in_group[:, 0]),
                 np.arange(len(b)) + np.repeat(groups[:, 0], in_group[:, 1])]
        written = np.empty(len(a) + len(b), object)
        for side, ids in enumerate((a, b)):
            written[order[side]] = self.written[side][0][ids]
            closing = groups[:, side] - 1
            written[order[side][closing]] = self.written[side][1][ids[closing]]
        parts, cuts = written.tolist(), after.sum(axis=1).tolist()
        texts = ["".join(parts[s:e])[:-1] for s, e in zip([0, *cuts], cuts)]
        self._keep(new, np.diff(after, axis=0, prepend=0), last,
                   (a[groups[:, 0] - 1] << 32) + b[groups[:, 1] - 1], texts)

    def _keep(self, new: list[str], sizes: np.ndarray, stops: np.ndarray, links: np.ndarray, texts: list[str]) -> None:
        have, total = len(self.texts), len(self.texts) + len(new)
        self.known.update(zip(new, range(have, total)))
        self.texts += texts
        if total > len(self.sizes):
            self.sizes = np.resize(self.sizes, (2 * total, 2))
            self.starts = np.resize(self.starts, 2 * total + 1)
        used = self.starts[have]
        if used + len(links) > len(self.links):
            self.links = np.resize(self.links, 2 * (used + len(links)))
        self.sizes[have:total] = sizes
        self.starts[have + 1:total + 1] = used + stops
        self.links[used:used + len(links)] = links

    def links_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All links of the given pieces, and how many each piece has."""
        counts = self.starts[numbers + 1] - self.starts[numbers]
        before = np.cumsum(counts) - counts
        return self.links[np.repeat(self.starts[numbers] - before, counts) + np.arange(counts.sum())], counts


@lru_cache(maxsize=1)
def piece_book(byte_level_file: str, piece_file: str) -> PieceBook:
    """The book of this worker process."""
    return PieceBook(byte_level_file, piece_file)


def _numbered(book: PieceBook, docs: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """``docs`` in the order in which they were cut, the numbers of the pieces
    of all texts that both tokenizers give back unchanged, one text after the
    other, and how many pieces each has (0 for the other texts)."""
    if len(book.known) > MOST_PIECES:
        book.forget()
    texts = pc.fill_null(docs["text"], "")
    odd = pc.match_substring_regex(texts, IRREGULAR).to_numpy(zero_copy_only=False)
    order = np.argsort(odd, kind="stable")
    n_regular = len(odd) - int(odd.sum())
    docs, texts = docs.take(pa.array(order)), texts.take(pa.array(order))

    cut = pc.split_pattern(texts.slice(0, n_regular), " ")
    counts = pc.list_value_length(cut).to_numpy(zero_copy_only=False).astype(np.int64)
    pieces = cut.flatten().dictionary_encode()
    numbers = book.numbers(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()]
    rest = [[p[1:] for p in PIECE.findall(" " + t) or [" " + t]] for t in texts.slice(n_regular).to_pylist()]
    numbers = np.concatenate([numbers, book.numbers([p for found in rest for p in found])])
    counts = np.concatenate([counts, np.array(list(map(len, rest)), np.int64)])

    of = np.repeat(np.arange(len(counts)), counts)
    empty = pc.equal(texts, "").to_numpy(zero_copy_only=False)
    without = empty | (np.bincount(of[book.sizes[numbers, 0] == 0], minlength=len(counts)) > 0)
    return docs, numbers[~without[of]], np.where(without, 0, counts)


def token_groups(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """(doc_id, n_a, n_b, groups_sha256, links) per document of ``docs``, with
    a code per link: the first id in the upper 32 bits, the second in the lower."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = piece_book(byte_level_file, piece_file)
        for batch in text_slices(batches, most_bytes=2 << 20):
            batch, numbers, n_pieces = _numbered(book, batch)
            ends = np.cumsum(n_pieces)
            links, per_piece = book.links_of(numbers)
            sizes = np.zeros((len(numbers) + 1, 3), np.int64)
            np.cumsum(np.column_stack([book.sizes[numbers], per_piece]), axis=0, out=sizes[1:])
            n_a, n_b, _ = (sizes[ends] - sizes[ends - n_pieces]).T
            texts, order = book.texts, numbers.tolist()
            digests = [hashlib.sha256(";".join([texts[i] for i in order[e - n:e]]).encode()).hexdigest() if n else ""
                       for e, n in zip(ends.tolist(), n_pieces.tolist())]
            offsets = pa.array(np.append(0, sizes[ends, 2]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_a), pa.array(n_b), pa.array(digests, pa.string()),
                 pa.ListArray.from_arrays(offsets, pa.array(links))], ["doc_id", "n_a", "n_b", "groups_sha256", "links"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        describe, "doc_id long, n_a long, n_b long, groups_sha256 string, links array<long>")


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer (a) and of a piece tokenizer
    with byte fallback (b) line up in every document of ``docs`` (doc_id, text).

    Returns (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256): the tokens of both sides, the groups, the links between
    tokens that end together, how many of the links are the most frequent one
    of their b id in the corpus, the sum of the links' frequencies, and the
    SHA-256 of the ids of all groups, written ``a1,a2|b1;a3|b2,b3``.

    Both tokenizers read a space and the text.  Null and empty texts, and those
    that one side doesn't give back byte for byte, have no tokens and an empty
    hash.  Repeated rows and rows without ``doc_id`` count as documents of
    their own; further columns are ignored.  The two files must lie at the same
    path on every executor.
    """
    groups = staged(token_groups(docs, byte_level_file, piece_file), "token-groups")
    # The vocabularies bound the number of different pairs.
    pairs = groups.select(F.explode("links").alias("code")).groupBy("code").agg(F.count("*").alias("n")).toPandas()
    pairs = pairs.sort_values("code")
    codes, counts = pairs["code"].to_numpy(np.int64), pairs["n"].to_numpy(np.int64)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_book.cache_clear()  # workers live on, and counting needs no tokenizer
        b_ids = codes & 0xFFFFFFFF
        most = np.zeros(b_ids.max(initial=0) + 1, np.int64)
        np.maximum.at(most, b_ids, counts)
        best = counts == most[b_ids]
        for batch in text_slices(batches, "links", 1 << 20):
            n_links = pc.list_value_length(batch["links"]).to_numpy().astype(np.int64)
            at, ends = np.searchsorted(codes, batch["links"].flatten().to_numpy()), np.cumsum(n_links)
            n_best, count_sum = (np.diff(np.append(0, np.cumsum(v[at]))[np.append(0, ends)]) for v in (best, counts))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_a"], batch["n_b"], *map(pa.array, (n_links, n_links, n_best, count_sum)),
                 batch["groups_sha256"]], [c.split()[0] for c in COLUMNS.split(", ")])

    return groups.mapInArrow(judge, COLUMNS)
