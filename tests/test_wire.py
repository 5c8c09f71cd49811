"""Framing, dead letters and replays checked by round trips and brute-force Python."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from riskloom.functions.jsontext import is_json_object, parse_object
from riskloom.jobs import ingest
from riskloom.operators import quality
from riskloom.sources import bronze
from riskloom.sources.schemas import LANDED_SCHEMA, TRANSACTION_SCHEMA_V2
from riskloom.sources.tables import read_table

TEXT = {"transaction_id", "user_id", "currency", "merchant_id", "merchant_name", "country", "city",
        "device_id", "device_type", "channel"}


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def _python_decode(value: bytes | None):
    """A plain reading of one frame, field by field."""
    if value is None or len(value) < 5:
        return None, False, {}
    sid = int.from_bytes(value[1:5], "big")
    if value[0] != 0 or sid not in (1, 2):
        return sid, False, {}
    try:
        body = json.loads(value[5:].decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return sid, False, {}
    if not isinstance(body, dict):
        return sid, False, {}
    out = {}
    for f in TRANSACTION_SCHEMA_V2.fields:
        v = body.get(f.name)
        if f.name in TEXT:
            out[f.name] = v if isinstance(v, str) else None
        elif f.name == "amount":
            out[f.name] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        elif f.name == "event_time":
            out[f.name] = v if isinstance(v, int) and not isinstance(v, bool) else None
        elif f.name == "is_international":
            out[f.name] = v if isinstance(v, bool) else None
        elif f.name == "metadata":
            out[f.name] = {k: x for k, x in v.items() if isinstance(x, str)} if isinstance(v, dict) else {}
    return sid, True, out


def test_decode_matches_python(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        raw = read_table(spark, root, "payment_messages")
        want = {(r["topic"], r["partition"], r["offset"]): _python_decode(r["value"]) for r in raw.collect()}
        got = ingest.decode_payment_messages(spark, root).collect()
        assert len(got) == raw.count()
        for row in got:
            sid, readable, fields = want[(row["topic"], row["partition"], row["offset"])]
            assert row["schema_id"] == sid
            assert row["readable"] == readable
            for name, value in fields.items():
                assert _same(row[name], value), (name, row[name], value)
            if not readable:
                assert all(row[f.name] is None for f in TRANSACTION_SCHEMA_V2.fields)


def test_dead_letter_values_parse_back_to_rows(spark, odd_root):
    records = ingest.dead_letter_records(spark, odd_root)
    parsed = records.select("key", F.from_json("value", LANDED_SCHEMA).alias("r"), "failed_rules")
    assert parsed.filter(F.size("failed_rules") == 0).count() == 0
    assert parsed.filter(~F.col("key").eqNullSafe(F.col("r.transaction_id"))).count() == 0
    landed = quality.quality_rule_failures(read_table(spark, odd_root, "landed_payments"))
    rejected = landed.filter(F.size("failed_rules") > 0).select(*LANDED_SCHEMA.fieldNames())
    back = parsed.select("r.*")
    def as_json(df):
        return df.select(F.to_json(F.struct(*[c for c in LANDED_SCHEMA.fieldNames() if c != "metadata"])))

    assert as_json(rejected).exceptAll(as_json(back)).count() == 0
    assert as_json(back).exceptAll(as_json(rejected)).count() == 0


def test_split_loses_no_row(spark, odd_root):
    flagged = ingest.split_by_quality(spark, odd_root)
    valid, invalid = quality.split_frames(read_table(spark, odd_root, "landed_payments"))
    total = read_table(spark, odd_root, "landed_payments").count()
    assert flagged.count() == total == valid.count() + invalid.count()


def test_dedupe_is_idempotent(spark, odd_root):
    once = ingest.dedupe_landed_payments(spark, odd_root)
    twice = bronze.first_landing(once)
    key = ["transaction_id", "loaded_at", "kafka_ts"]
    assert once.select(*key).exceptAll(twice.select(*key)).count() == 0
    assert once.count() == twice.count() == once.select("transaction_id").distinct().count()


def _python_replay(value: str | None):
    try:
        body = json.loads(value) if value is not None else None
    except ValueError:
        body = None
    if not isinstance(body, dict):
        return False, ["unparseable"], False
    amount = body.get("amount") if isinstance(body.get("amount"), (int, float)) else None
    et = body.get("event_time") if isinstance(body.get("event_time"), int) else None
    if et is not None and 0 < et < 100_000_000_000:
        et *= 1000
    device = body.get("device_type")
    device = device.strip().lower() if isinstance(device, str) else None
    failed = []
    if amount is None or not (amount > 0 and math.isfinite(amount)):
        failed.append("amount_positive")
    if not isinstance(body.get("user_id"), str):
        failed.append("user_id_not_null")
    if not isinstance(body.get("transaction_id"), str):
        failed.append("tx_id_not_null")
    if et is None or et <= 0:
        failed.append("valid_event_time")
    return True, failed, not failed and device in ("mobile", "web", "atm", "pos")


def test_replay_matches_python(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        raw = {(r["partition"], r["offset"]): r["value"] for r in read_table(spark, root, "dead_letters").collect()}
        for row in ingest.replay_dead_letters(spark, root).collect():
            parsed, failed, recovered = _python_replay(raw[(row["partition"], row["offset"])])
            assert (row["parsed"], list(row["failed_rules"]), row["recovered"]) == (parsed, failed, recovered)


def test_only_one_json_object_is_readable(spark):
    good = ['{"a":1}', ' {"a": {"b":[1,NaN]}} ', '{}', '{"a":' + " " * 40 + 'NaN}', '{"a":"NaN, x"}']
    bad = [None, "", "x", "[]", "[{}]", "1", '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "{'a':1}", '{"a":Infinity}', '{"a":1', '{"a"}', "null"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", is_json_object(F.col("t")).alias("ok")).collect()
    assert [r["t"] for r in rows if r["ok"]] == good


def test_numbers_are_not_read_from_text(spark):
    texts = ['{"amount":"NaN"}', '{"amount":NaN}', '{"amount":" Infinity"}', '{"amount":2.5,"user_id":"NaN"}', '{"amount":"2.5"}']
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = frame.select(parse_object(F.col("t"), TRANSACTION_SCHEMA_V2).alias("r")).select("r.amount", "r.user_id").collect()
    assert [str(r["amount"]) for r in rows] == ["None", "nan", "None", "2.5", "None"] and rows[3]["user_id"] == "NaN"


def test_text_is_not_read_from_numbers_or_objects(spark):
    texts = ['{"user_id":5,"metadata":{"a":"x","b":1,"c":null,"d":{"e":"f"},"amount":"NaN?"}}', '{"user_id":{"a":1}}',
             '{"user_id":"{}","metadata":7}', '{"user_id":"5","metadata":{"n":NaN}}']
    frame = spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1)
    rows = frame.select(parse_object(F.col("t"), TRANSACTION_SCHEMA_V2).alias("r")).select("r.user_id", "r.metadata").collect()
    assert [tuple(r) for r in rows] == [(None, {"a": "x", "amount": "NaN?"}), (None, None), ("{}", None), ("5", {})]


def test_only_texts_with_a_nan_are_searched_by_patterns(spark, capsys):
    frame = spark.createDataFrame([("{}",)], "t string")
    frame.select(is_json_object(F.col("t")), parse_object(F.col("t"), TRANSACTION_SCHEMA_V2)).explain()
    plan = capsys.readouterr().out
    assert plan.count("regexp_replace(") == plan.count(", NaN) THEN regexp_replace(") > 0
    assert plan.count("RLIKE") == plan.count(", Infinity)) AND") > 0
