"""Document operators against direct, quadratic or whole-corpus versions."""

from __future__ import annotations

import random
import time
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from corpus_rows import ASCII_LOWER, SCHEMA, SPACES, bag, corpus, smallest_reachable, words

from tillroll.llm import simhash
from tillroll.llm.host_quality import judge_documents
from tillroll.llm.line_dedup import drop_common_lines
from tillroll.llm.mixing import apportion, mix, mixed_documents
from tillroll.llm.packing import best_fit, pack
from tillroll.llm.simhash import near_duplicates
from tillroll.llm.substring_dedup import remove_repeated_passages
from tillroll.llm.surrogates import entities, identity, replace_personal_data, replaced, surrogate


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA)


def simhash_of(text: str | None) -> int:
    w = [x.translate(ASCII_LOWER) for x in words(text)]
    if not w:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 4]), 42) for i in range(max(1, len(w) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_are_those_of_all_pairs(docs):
    rows = corpus()
    prints = [simhash_of(r[1]) for r in rows]
    groups = smallest_reachable([r[0] for r in rows], lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    assert bag(near_duplicates(docs).collect()) == bag((r[0], f"{p:016x}", g) for r, p, g in zip(rows, prints, groups))


@pytest.mark.parametrize("most_in_bucket", [20_000, 5])
def test_links_connect_dense_fingerprints(spark, most_in_bucket):
    draw = random.Random(1)
    prints = [0x1234567890ABCDEF]
    while len(prints) < 150:
        flipped = draw.choice(prints)
        for b in draw.sample(range(64), draw.randint(1, 6)):
            flipped ^= 1 << b
        if flipped not in prints:
            prints.append(flipped)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    groups = spark.createDataFrame(list(enumerate(signed)), "id long, fp long")
    links = {tuple(r) for r in simhash.fingerprint_links(groups, 4, most_in_bucket).collect()}
    near = lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4
    assert all(near(a, b) for a, b in links)
    ids = list(range(len(prints)))
    assert smallest_reachable(ids, lambda i, j: (i, j) in links or (j, i) in links) == smallest_reachable(ids, near)


@pytest.mark.parametrize("window", [5, 35])
def test_repeated_passages_go(docs, window):
    rows = corpus()
    starts = Counter(tuple(w[i:i + window]) for r in rows for w in [words(r[1])] for i in range(len(w) - window + 1))
    want = []
    for r in rows:
        w = words(r[1])
        gone = {i + k for i in range(len(w) - window + 1) if starts[tuple(w[i:i + window])] > 1 for k in range(window)}
        want.append((r[0], len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    assert sum(x[2] for x in want)
    assert bag(remove_repeated_passages(docs, window).collect()) == bag(want)


def test_common_lines_stay_in_the_last_document(docs):
    rows = corpus()
    key = lambda line: line.strip(SPACES).translate(ASCII_LOWER)
    holders = defaultdict(set)
    for r in rows:
        for line in (r[1] or "").split("\n"):
            if len(key(line)) >= 40 and r[0] is not None:
                holders[key(line)].add(r[0])
    want = []
    for r in rows:
        lines = (r[1] or "").split("\n")
        kept = [x for x in lines if r[0] is None or len(holders[key(x)]) < 5 or r[0] == max(holders[key(x)])]
        want.append((r[0], len(lines), len(lines) - len(kept), "\n".join(kept)))
    assert sum(x[2] for x in want)
    assert bag(drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", "text").collect()) == bag(want)


def test_quality_measures(docs):
    want = []
    for r in corpus():
        w = words(r[1])
        seen = Counter(zip(w, w[1:], w[2:]))
        twice = {i + k for i, x in enumerate(zip(w, w[1:], w[2:])) if seen[x] > 1 for k in range(3)}
        lines = [x for x in (r[1] or "").split("\n") if words(x)]
        want.append((r[0], len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in r[1] or ""),
                     len(lines) - len(set(lines)), len(twice), len(w) < 50 or 2 * len(twice) > len(w)))
    assert bag(x[:7] for x in judge_documents(docs).collect()) == bag(want)


def test_a_failing_host_takes_its_documents_along(spark):
    good, bad = " ".join(f"word{i}" for i in range(80)), "too short"
    rows = [(i, bad if i % 10 < 9 else good, "bad") for i in range(200)]
    rows += [(1000 + i, good if i % 20 else bad, f"good{i % 7}") for i in range(700)] + [(5000, bad, "tiny"), (5001, good, None)]
    kept = {r["doc_id"] for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
            .where("kept").collect()}
    assert kept == {r[0] for r in rows if r[1] == good and r[2] != "bad"}


def test_seats_follow_the_highest_quotients():
    draw = np.random.default_rng(3)
    for _ in range(50):
        claims, seats = draw.integers(0, 1000, 6).astype(float), int(draw.integers(0, 400))
        held = np.zeros(6, int)
        for _ in range(seats if claims.sum() else 0):
            held[np.argmax(claims / (2 * held + 1))] += 1
        assert apportion(claims, seats).tolist() == held.tolist()


def test_the_mix_meets_its_targets(docs):
    taken = mix(docs).collect()
    assert len(taken) == len(corpus())
    assert bag(taken) == bag(mix(docs).collect())
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in taken)
    by_source = Counter()
    for r in taken:
        by_source[r["source_size"], r["target"]] += r["taken"]
    assert sum(r["size"] for r in taken) == pytest.approx(sum(target for _, target in by_source), abs=0.01)
    assert all(abs(n - target) <= 16 for (_, target), n in by_source.items())
    copies = mixed_documents(docs)
    assert copies.columns == docs.columns
    assert sum(len(words(r["text"])) for r in copies.collect()) == sum(by_source.values())


def test_packing_keeps_every_word_once_and_conflicts_apart(docs):
    by_bin, covered = defaultdict(list), Counter()
    texts = {(r[0], len(words(r[1]))): (r[1], r[3]) for r in corpus()}
    for r in pack(docs, capacity=100, most_of_source=2).collect():
        by_bin[r["bin_id"]].append(r)
        covered[r["doc_id"]] += r["length"]
    want = Counter()
    for r in corpus():
        want[r[0]] += len(words(r[1]))
    assert covered == +want
    for pieces in by_bin.values():
        pieces.sort(key=lambda r: r["offset"])
        ends = [r["offset"] + r["length"] for r in pieces]
        assert [r["offset"] for r in pieces] == [0, *ends[:-1]] and ends[-1] <= 100
        assert len({r["doc_id"] for r in pieces if r["doc_id"] is not None}) == sum(r["doc_id"] is not None for r in pieces)


def test_each_piece_gets_the_tightest_compatible_bin():
    draw = np.random.default_rng(4)
    lengths = np.sort(draw.integers(1, 60, 400))[::-1].copy()
    sources, clusters = draw.integers(-1, 90, 400), draw.integers(-1, 150, 400)
    bins, held = [], []
    for size, s, c in zip(lengths, sources, clusters):
        room = [(left, b) for b, left in enumerate(bins) if left >= size and left > 0
                and (s == -1 or sum(x == s for x, _ in held[b]) < 2) and (c == -1 or all(x != c for _, x in held[b]))]
        if room:
            b = min(room)[1]
        else:
            bins.append(100)
            held.append([])
            b = len(bins) - 1
        bins[b] -= size
        held[b].append((s, c))
    got = best_fit(lengths, sources, clusters, 100, 2)
    assert np.sort(100 - np.bincount(got, lengths)).tolist() == sorted(bins)


def test_surrogates_are_consistent_and_distinct(spark):
    # Made-up personal data.
    texts = ["Write to ann.lee@mail.example.com or +1 (212) 555-0199.", "ann.lee@mail.example.com, card 4111 1111 1111 1111",
             "Frau Müller met Mr. John Smith at 192.0.2.7.", "Г-жа Иванова, 192.0.2.7", None, "", "nothing at all",
             *[f"from 198.51.{i // 200}.{i % 200}" for i in range(400)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {r["doc_id"]: r for r in replace_personal_data(docs, b"key").collect()}
    pairs = {}
    for i, text in enumerate(texts):
        old, now = entities(text), entities(new[i]["text"])
        assert new[i]["n_entities"] == len(old) and [x[2] for x in old] == [x[2] for x in now]
        for a, b in zip(old, now):
            assert pairs.setdefault(a[2:], b[2:]) == b[2:]
    assert len(set(pairs.values())) == len(pairs) and not set(pairs) & set(pairs.values())
    assert new[4]["text"] is None and new[6]["text"] == "nothing at all"
    assert surrogate("family-f", "Иванова", b"key", 0).endswith("а")
    assert [x[2:] for x in entities("Mr. John Smith, Ms. Smith and Dr. who")] == [
        ("given-m", "John"), ("family-n", "Smith"), ("family-n", "Smith")]
    card = surrogate("card", "4111 1111 1111 1111", b"key", 0)
    digits = [int(c) for c in card if c != " "]
    assert card[4] == " " and sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_names_go_wherever_they_stand():
    # Made-up people.
    text = ("Smith? Mr. John Smith came. Smith said that JOHN and Anna Smith-Jones took Smith's car. "
            "Herr Dr. Müller, Dr. J. R. Brown and Mrs. Ann B. Lee left; Brown, Müller and _Lee_ waved. A smith, Smithson")
    new, n = replaced(text, b"key", {})
    john, smith, brown, lee, mueller, ann = (surrogate(k, v, b"key", 0) for k, v in (
        ("given-m", "John"), ("family-n", "Smith"), ("family-n", "Brown"), ("family-n", "Lee"), ("family-n", "Müller"),
        ("given-f", "Ann")))
    assert n == 14 and new == (
        f"{smith}? Mr. {john} {smith} came. {smith} said that {john.upper()} and Anna {smith}-Jones took {smith}'s car. "
        f"Herr Dr. {mueller}, Dr. J. R. {brown} and Mrs. {ann} B. {lee} left; {brown}, {mueller} and _{lee}_ waved. "
        "A smith, Smithson")


# Made-up numbers.
@pytest.mark.parametrize("number", [
    "+1 (743) 555-3824", "+12125550199", "(212) 555-0199", "212.555.0199", "+44 20 7946 0958", "07700 900123",
    "+33 6 12 34 56 78", "+33 (0)6 12 34 56 78", "0033 6 12 34 56 78", "06 12 34 56 78", "06.12.34.56.78", "0612345678",
    "+49 30 1234567", "+49 (0)30 1234567", "030 1234567", "(030) 123 45 67", "0171/1234567", "030 123 456 78",
    "+34 612 34 56 78", "612 34 56 78", "91 234 56 78", "612 345 678"])
def test_phone_numbers_of_several_countries(number):
    assert [x[2:] for x in entities(f"Tel.: {number}, or later")] == [("phone", number)]
    for key in (b"a", b"b", b"c", b"d"):
        new = surrogate("phone", number, key, 0)
        assert new != number and [x[2:] for x in entities(f"({new})")] == [("phone", new)]


# Made-up entities, each written in several ways.
@pytest.mark.parametrize("kind, spellings", [
    ("email", ["Ann.Lee@x.example.com", "ann.lee@x.example.com"]), ("card", ["4111 1111 1111 1111", "4111-1111-1111-1111"]),
    ("phone", ["+33 6 12 34 56 78", "+33 (0)6 12 34 56 78", "0033 6 12 34 56 78", "+33612345678"]),
    ("iban", ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000"]),
    ("ip6", ["2606:4700::1", "2606:4700:0:0:0:0:0:1"])])
def test_one_surrogate_however_an_entity_is_written(kind, spellings):
    new = []
    for value in spellings:
        assert [x[2:] for x in entities(f"see {value}, AND 2020")] == [(kind, value)]
        new.append(surrogate(kind, value, b"key", 0))
        assert [x[2:] for x in entities(f"see {new[-1]} AND 2020")] == [(kind, new[-1])]
        assert surrogate(kind, value, b"key", 40) != new[-1]
    assert len({identity(kind, n) for n in new}) == 1 and identity(kind, new[0]) != identity(kind, spellings[0])


def test_names_of_other_scripts_and_titles(spark):
    # Made-up mentions.
    found = lambda text: [x[2:] for x in entities(text)]
    assert found("Herr Ludwig van Beethoven") == [("given-m", "Ludwig"), ("family-n", "Beethoven")]
    assert found("Frau von Bergen") == [("family-n", "Bergen")] and found("Ms. 王芳") == [("family-n", "王芳")]
    for name in ("王芳", "Παπάς", "Иванов", "SMITH"):
        new = surrogate("family-n", name, b"key", 0)
        assert new != name and unicodedata.name(new[0]).split()[0] == unicodedata.name(name[0]).split()[0]
    texts = ["Dr. John Smith", "Mr. John Smith", "Mr. JOHN SMITH", "Dr. John Smith, Mr. John Smith"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = [r["text"] for r in replace_personal_data(docs, b"key").orderBy("doc_id").collect()]
    assert new[0][4:] == new[1][4:] and new[2][4:] == new[1][4:].upper() and new[3] == f"{new[0]}, {new[1]}"
    with pytest.raises(ValueError):
        replace_personal_data(docs, b"")


def test_late_draws_keep_their_promises():
    for attempt in range(12, 60):
        assert int(surrogate("ip", "192.0.2.7", b"key", attempt).split(".")[0]) >= 240
        assert surrogate("phone", "+44 20 7946 0958", b"key", attempt).startswith("+44 ")


@pytest.mark.parametrize("piece", ["Mr. ", "Mr. A. ", "1", "1 ", "a@", "1.", "Dr. van ", "2001:", "AB12 ", "a1-", "+1 ", "(0", "Mr. X-"])
def test_long_texts_take_linear_time(piece):
    start = time.process_time()
    entities((piece * 1_000_000)[:1_000_000])
    assert time.process_time() - start < 60


def test_other_numbers_are_no_phone_numbers():
    text = "On 2024-05-12 10:30 and 12.05.2024, 1,234,567 of 12,000,000 paid 0.12345678 or 06 12 34; 1990 2000 10 20"
    assert entities(text) == []
    assert entities("12 000 000 units, 12 700 000 000 more, 712 345 678 901 and 1.234.567; at 10:30:15 std::a1") == []
    assert [x[3] for x in entities("+33 6 12 34 56 78 2024")] == ["+33 6 12 34 56 78"]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for operator in (near_duplicates, remove_repeated_passages, drop_common_lines, judge_documents, mix,
                     mixed_documents, pack, lambda d: replace_personal_data(d, b"key")):
        assert operator(none).collect() == []
