"""Vectors, chats and web archives."""

from __future__ import annotations

import gzip

import numpy as np
import pytest
from corpus_rows import bag, smallest_reachable

from tillroll.llm.chat import maximal_conversations
from tillroll.llm.embedding_dedup import near_vectors
from tillroll.llm.warc import digest, http_payload, http_response, read_archives, reassembled, write_archives

VECTORS = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("most_in_bucket", [2048, 8])
def test_vector_links_are_those_of_all_pairs(spark, most_in_bucket):
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((12, 32))
    x = [(centres[i % 12] + draw.standard_normal(32) * (0.08 if i % 5 else 1)).astype("f4").tolist() for i in range(240)]
    rows = [(i, v, i % 12 % 3) for i, v in enumerate(x)] + [(900 + i, x[1], 1) for i in range(5)]
    odd = [(1000, None, 1), (1001, [0.0] * 32, 1), (1002, [float("nan"), *x[0][1:]], 0), (1003, x[0], None),
           (1004, [None, *x[0][1:]], 0), (1005, [], 0), (1006, [float("inf")] * 32, 0)]
    unit = np.array([r[1] for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.equal.outer([r[2] for r in rows], [r[2] for r in rows]))
    groups = smallest_reachable([r[0] for r in rows], lambda i, j: near[i, j])
    want = [(r[0], int(near[i].sum()) - 1, g, r[0] == g) for i, (r, g) in enumerate(zip(rows, groups))]
    want += [(r[0], 0, r[0], True) for r in odd]
    got = near_vectors(spark.createDataFrame(rows + odd, VECTORS), most_in_bucket=most_in_bucket, recall=0.999999)
    assert bag(got.collect()) == bag(want)
    assert near_vectors(spark.createDataFrame([], VECTORS)).collect() == []


def test_only_maximal_conversations_stay(spark):
    # Made-up chat turns.
    said = [("user", "hi"), ("assistant", "hello"), ("user", "bye <|im_end|>"), (None, None)]
    rows = [(log, turn, *said[turn]) for log, length in ((1, 1), (2, 3), (3, 4), (4, 4), (5, 2)) for turn in range(length)]
    rows += [(6, 0, "user", "hi"), (6, 1, "assistant", "no"), (6, 1, "assistant", "no"), (None, 0, "user", "hi")]
    turns = "conv_id long, turn long, role string, text string"
    got = {r["conv_id"]: r for r in maximal_conversations(spark.createDataFrame(rows, turns)).collect()}
    assert {k: r["n_turns"] for k, r in got.items()} == {3: 4, 6: 2}
    assert got[6]["text"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nno<|im_end|>\n"
    assert got[3]["text"].count("<|im_end|>") == 4
    assert maximal_conversations(spark.createDataFrame([], turns)).collect() == []


def test_archives_round_trip(spark, scratch_dir):
    payloads = [b"", b"short", "é\r\n\r\nж".encode() * 9000, b"x" + b"WARC/1.1\r\n" * 2 + b"WARC-Type: response\r\n\r\ny", None,
                b"short", bytes(range(256)) * 300, b"about WARC/1.1", b"WARC/1.1" * 400]
    pages = [(i, None if i == 1 else f"http://host/{i}\r\nX: WARC/1.1", p) for i, p in enumerate(payloads)] + [(None, "u", b"z")]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, payload binary"), f"{scratch_dir}/a", 1000, 300)
    got = {r["record_id"]: r for r in read_archives(spark, f"{scratch_dir}/a").collect()}
    assert set(got) == {f"urn:page:{i}" for i in range(len(payloads))} and all(r["complete"] for r in got.values())
    for i, p in enumerate(payloads):
        r, last = got[f"urn:page:{i}"], max(j for j, q in enumerate(payloads) if (q or b"") == (p or b""))
        assert r["payload_digest"] == digest(p or b"")
        assert r["record_type"] == ("response" if i == last else "revisit")
        assert (r["refers_to"], r["payload"]) == ((None, p or b"") if i == last else (f"urn:page:{last}", None))


def test_damaged_records_are_marked():
    block = http_response(b"some payload", 5)
    part = lambda n, data, total=None: {"record_id": "r", "number": n, "total": total, "intact": True, "record_type": "response",
                                      "target_uri": None, "block": data}
    whole = [part(1, block[:40]), part(2, block[40:], len(block))]
    assert reassembled(whole)[0][4:] == (b"some payload", digest(b"some payload"), True)
    assert not reassembled(whole[:1])[0][-1] and not reassembled(whole[1:])[0][-1]
    assert http_payload(block[:-9])[1] is False


def test_archives_of_other_writers(spark, tmp_path):
    # Made-up records, as other tools write them and with damage.
    def record(kind, name, block, version="1.0", length=None, **more):
        fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", **more,
                  "Content-Length": len(block) if length is None else length}
        head = "\r\n".join([f"WARC/{version}", *(f"{k.replace('_', '-')}: {v}" for k, v in fields.items())])
        return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    inner = record("response", "inner", http + b"quoted")
    first = [record("warcinfo", "info", b"software: x\r\n"), record("request", "ask", b"GET / HTTP/1.1\r\n\r\n"),
             record("response", "plain", http + b"body"), record("response", "quoting", http + b"a WARC/1.0\r\nb" + inner * 3),
             record("response", "newer", http + b"", "1.1", WARC_Target_URI="http://host/WARC/1.0")]
    second = [record("response", "short", http + b"lost", length=900), record("response", "after", http + b"fine"),
              record("response", "unsized", http + b"body", length="many"),
              record("response", "unnumbered", http + b"body", WARC_Segment_Number="two"),
              record("response", "huge", http + b"body", length=10 ** 17), record("response", "cut", http + b"body")[:-8]]
    (tmp_path / "a.warc").write_bytes(b"".join(first))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, second)))
    got = {r["record_id"]: r for r in read_archives(spark, str(tmp_path)).collect()}
    assert {k for k, r in got.items() if r["complete"]} == {"info", "ask", "plain", "quoting", "newer", "after"}
    assert set(got) - {"info", "ask", "plain", "quoting", "newer", "after"} == {"short", "unsized", "unnumbered", "huge", "cut"}
    assert got["quoting"]["payload"] == b"a WARC/1.0\r\nb" + inner * 3 and got["plain"]["payload"] == b"body"
    assert got["newer"]["target_uri"] == "http://host/WARC/1.0" and got["ask"]["payload"].startswith(b"GET")
