"""Personal data and secrets against plain Python scans of the same texts.

All identifiers, numbers and credentials below are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import json
import random
import re
import time
import zlib
from itertools import accumulate
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from riskloom.llm import pii, secrets
from riskloom.llm.arrays import running

ODD_TEXTS = [
    None, "", " ", "a.b@c.d-e.f@g.hh x@y", "a@b.co_x@y.com a@b.c..d", "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.4 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111  1111", "+1 (743) 555-3824. +49 30 (12) 34 56 78) +1 2",
    "mail \U0001F600 jo@ex.org \U0001F600 10.0.0.1", "é" * 30 + " ü@x.yz u.v@x.yz\n+44 20 7946 0958",
    "5" * 3000 + "a" * 3000 + "@" + ".b" * 3000, "call 555-123-4567 or (212) 555-0100; order 555-123-4567",
    "99999999999999999999.1.1.1 0000000000000000000001.1.1.1",
]


def luhn(digits: str) -> bool:
    odd = [int(d) for d in digits[::-1]]
    return (sum(odd[::2]) + sum(sum(divmod(2 * d, 10)) for d in odd[1::2])) % 10 == 0


def personal_data(text: str | None) -> list:
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    found = [(m.start(), n, m.end()) for n, (pattern, valid) in enumerate(rules)
             for m in re.finditer(pattern, text or "") if valid(m[0])]
    return [f"{pii.KINDS[n]}:{a}:{b}" for a, n, b in sorted(found)]


@pytest.fixture(scope="module")
def texts(spark, small_root, odd_root):
    stored = [r["text"] for root in (small_root, odd_root)
              for r in spark.read.parquet(f"{root}/documents.parquet").select("text").collect()]
    return [*ODD_TEXTS, *stored]


def test_strict_personal_data(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in pii.find_personal_data(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        expected = personal_data(text)
        assert rows[i]["strict_spans"] == ",".join(expected), text and text[:200]
        assert set(expected) <= set(filter(None, rows[i]["spans"].split(",")))
        assert [rows[i][f"n_{k}"] for k in pii.KINDS] == [sum(s.startswith(k) for s in expected) for k in pii.KINDS]


def test_many_matches_in_one_text(spark):
    """Twice the matches take about twice the time, so one log file can't stop a job."""
    line = "10.0.{}.{} call 212-555-2{:03} jo{}@ex.org\n"
    seconds = []
    for n in (2_000, 20_000, 40_000):
        text = "".join(line.format(i % 256, i % 100, i % 1000, i) for i in range(n))
        start = time.monotonic()
        row = pii.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
        seconds.append(time.monotonic() - start)
        assert row["n_ip"] == row["n_email"] == n and row["strict_spans"] == ",".join(personal_data(text))
        assert row["spans"].count("phone:") == n
    assert seconds[2] < 3 * seconds[1] + 2


def test_running_merges(spark):
    draw = random.Random(1)
    rows = [([draw.randint(0, 99) for _ in range(n)],) for n in (0, 1, 127, 128, 129, 1000)]
    df = spark.createDataFrame(rows, "v array<long>").select("v", running(F.col("v"), lambda a, b: a + b), running(F.col("v"), F.greatest))
    for values, sums, tops in df.collect():
        assert sums == list(accumulate(values)) and tops == list(accumulate(values, max))


def test_votes_find_their_own_reliability():
    # Two labelers agree on the truth; the third votes at random.
    counts = {(1, 1, 1): 45, (1, 1, -1): 45, (-1, -1, 1): 55, (-1, -1, -1): 55}
    belief = pii.labeler_posteriors(counts)
    assert min(belief[1, 1, 1], belief[1, 1, -1]) > 0.9 > 0.1 > max(belief[-1, -1, 1], belief[-1, -1, -1])
    bias, first, second, third = pii.span_classifier(counts, belief)
    assert first > 5 * abs(third) and second > 5 * abs(third)
    assert pii.span_classifier({}, {}) == [0.0] * 4


def open_secrets(text: str | None) -> list:
    key = r"""(password|passwd|secret|token|api_?key)"""
    key = re.sub("[a-z]", lambda m: f"[{m[0]}{m[0].upper()}]", key)
    rules = [(key + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
             (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), (r"[0-9a-f]+", lambda m: len(m[0]) >= 24)]
    found = [(m.start(), n, m.end()) for n, (pattern, valid) in enumerate(rules)
             for m in re.finditer(pattern, text or "") if valid(m)]
    return sorted(found)


def test_open_secrets(texts):
    odd = ["secret: token: abcdef", "TOKEN=token=abcdef", "ſecret=abcdefg", "api_KEY = 'a.b/c=d'", "AKIAAKIA" + "A" * 12 + "x",
           "İpassword=hunter22 " + "0f" * 12 + "g"]
    for text in [*texts, *odd]:
        assert secrets.scan_text(text)[0] == open_secrets(text), text and text[:200]


@pytest.mark.parametrize("wrap", [
    lambda s: quote(s, safe=""), lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
    lambda s: base64.b64encode(s.encode()).decode(), lambda s: base64.urlsafe_b64encode(gzip.compress(s.encode())).decode(),
    lambda s: quote(base64.b64encode(quote(s, safe="").encode()).decode(), safe=""),
    lambda s: base64.b64encode(gzip.compress(base64.b64encode(s.encode()))).decode()])
def test_encoded_secret_maps_to_its_place(wrap):
    inner = "é password=hunter22hunter22 %"
    hidden = wrap(inner)
    text = f"ünï {hidden} end"
    plain, found = secrets.scan_text(text)
    assert (kinds := {n for _, n, _ in set(found) - set(plain)}) == {0}, kinds
    assert all(4 <= a < b <= 4 + len(hidden) for a, _, b in found)


def test_percent_escapes_map_exactly():
    text = "x %70assword%3Dhunter22 y"
    _, found = secrets.scan_text(text)
    assert [text[a:b] for a, _, b in found] == ["%70assword%3Dhunter22"]


def test_repeated_encoded_secret_is_found_at_every_place():
    hidden = base64.b64encode(b"password=hunter22hunter22").decode().rstrip("=")
    text = f"a {hidden}\nb {hidden}\n"
    _, found = secrets.scan_text(text)
    assert [text[a:b] for a, _, b in found] == [hidden] * 2


@pytest.mark.parametrize("wrap", [
    lambda s: base64.b64encode(gzip.compress(gzip.compress(s))).decode(), lambda s: quote(gzip.compress(s), safe=""),
    lambda s: quote(zlib.compress(zlib.compress(s))), lambda s: "".join(f"\\u{b:04x}" for b in gzip.compress(s)),
    lambda s: json.dumps(gzip.compress(s).decode("latin-1")),
    lambda s: base64.b64encode(b"head" + zlib.compress(quote(gzip.compress(s)).encode()) + b"tail").decode()])
def test_packed_secret_is_found_under_any_layer(wrap):
    hidden = wrap(b"say password=hunter22hunter22 ")
    text = f"ab {hidden} end"
    _, found = secrets.scan_text(text)
    assert found and all(n == 0 and 3 <= a < b <= 3 + len(hidden) for a, n, b in found)


OUTER = {"none": lambda s: s, "percent": lambda s: quote(s, safe=""), "unicode": lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
         "base64": lambda s: base64.b64encode(s.encode()).decode(), "gzip": lambda s: base64.b64encode(gzip.compress(s.encode())).decode()}


@pytest.mark.parametrize("outer", OUTER)
def test_all_levels_and_broken_lines_under_any_layer(outer):
    secret = b"x" * 50 + b" password=hunter22hunter22 " + b"y" * 50
    inner = [quote(zlib.compress(secret, level), safe="") for level in range(10)]
    inner += ["".join(f"\\u{b:04x}" for b in zlib.compress(secret, level)) for level in range(10)]
    lines = base64.encodebytes(secret * 3).decode()
    inner += [lines, lines.replace("\n", "\r\n    "), base64.encodebytes(zlib.compress(secret + random.Random(0).randbytes(200), 3)).decode()]
    for hidden in map(OUTER[outer], inner):
        _, found = secrets.scan_text(f"ab {hidden} end")
        assert any(n == 0 for _, n, _ in found), hidden[:80]
        assert all(3 <= a < b <= 3 + len(hidden) for a, _, b in found)
    # Each copy of the secret, also one across a break, maps to a place of its own.
    assert outer != "none" or len(secrets.scan_text(lines)[1]) == 3


def test_large_packed_stream_is_read_to_its_end():
    draw = random.Random(0)
    noise = "é".encode() * (36 << 20)
    inner = gzip.compress(draw.randbytes(100_000) + b" password=hunter22hunter22")
    hidden = base64.b64encode(gzip.compress(noise + inner, 1)).decode().rstrip("=")
    assert (0, 0, len(hidden)) in secrets.scan_text(hidden)[1]


@pytest.mark.parametrize("before", ["", "https://h.example/data/", "a/", "ab-", "abc_", "id_1234/"])
@pytest.mark.parametrize("after", ["", "/next", "-x", "_yz"])
@pytest.mark.parametrize("secret", [b"password=hunter22hunter22;", b"\xe9\x00\xff password=hunter22hunter22 \xe9"])
def test_base64_secret_is_found_beside_other_characters(before, after, secret):
    hidden = base64.urlsafe_b64encode(secret).decode().rstrip("=")
    text = f"{before}{hidden}{after}"
    (start, kind, end), = secrets.scan_text(text)[1]
    at = len(before) + secret.index(b"password") * 4 // 3
    assert (start, kind, end) == (at, 0, at + len("password=hunter22hunter22") * 4 // 3 + 1)


def test_find_secrets_keeps_rows_and_ids(spark):
    big = 2**60 + 1
    docs = spark.createDataFrame([(big, None, 1), (None, "AKIA" + "B" * 16, 2), (big, "", 3)], "doc_id long, text string, spans int")
    rows = sorted((r["doc_id"] or 0, r["open_spans"], r["spans"]) for r in secrets.find_secrets(docs).collect())
    assert rows == [(0, "access:0:20", "access:0:20"), (big, "", ""), (big, "", "")]
