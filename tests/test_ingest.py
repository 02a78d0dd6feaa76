"""Request verification and decoding against a plain-Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import json
import re

from pyspark.sql import functions as F

from rollcall.operators import ingest
from rollcall.sources.tables import SCHEMAS, read_table

KEY = "gate-demo-secret-2024"
TIME_RE = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{2}):(\d{2})(\.\d+)?$")


def reference_outcome(body: bytes, signature, key: str):
    if signature != hmac.new(key.encode(), body, hashlib.sha256).hexdigest():
        return "signature", None, None, None, None
    try:
        parsed = json.loads(body.decode("utf-8"), object_pairs_hook=lambda p: ("object", p))
    except (ValueError, UnicodeDecodeError):
        return "payload", None, None, None, None
    if not (isinstance(parsed, tuple) and parsed[0] == "object"):
        return "payload", None, None, None, None
    pairs = parsed[1]
    fields = {}
    for k, v in pairs:
        if k.lower() in ("uid", "device_id", "waktu"):
            fields[k.lower()] = v
    if any(not isinstance(v, str) for v in fields.values()):
        return "payload", None, None, None, None
    uid, dev, waktu = (fields.get(f, "") for f in ("uid", "device_id", "waktu"))
    m = TIME_RE.match(waktu)
    ts = None
    if m:
        y, mo, d, h, mi, s, frac = m.groups()
        try:
            micro = int((frac[1:] + "000000")[:6]) if frac else 0
            ts = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micro)
        except ValueError:
            ts = None
    return ("accepted" if ts else "time"), uid, dev, waktu, ts


def _requests(spark, rows):
    return spark.createDataFrame([(bytearray(b), s, dt.datetime(2024, 12, 16, 0, 0, i)) for i, (b, s) in
                                  enumerate(rows)], SCHEMAS["tap_requests"])


def _sign(body: bytes) -> str:
    return hmac.new(KEY.encode(), body, hashlib.sha256).hexdigest()


def test_parse_matches_reference_on_table(spark, sf001):
    req = read_table(spark, sf001, "tap_requests")
    got = ingest.parse_requests(req, KEY).select("body", "signature", "outcome", "uid", "device_id", "waktu",
                                                 "tap_ts").collect()
    assert len(got) == req.count()
    for r in got:
        want = reference_outcome(bytes(r.body), r.signature, KEY)
        assert (r.outcome, r.uid, r.device_id, r.waktu, r.tap_ts) == want, bytes(r.body)


def test_parse_odd_requests(spark):
    # made-up request bodies covering each rule
    bodies = [
        b'{"uid":"A1","device_id":"d1","waktu":"2024-01-08 07:00:59"}',
        b'{"UID":"A1","Device_ID":"d1","WAKTU":"2024-01-08 7:00:59.25","extra":1}',
        b'{"uid":12,"device_id":"d1","waktu":"2024-01-08 07:00:59"}',
        b'{"uid":"A1","device_id":"d1"}',
        b'{"uid":"A\\u0031","device_id":"d1","waktu":"2024-02-30 07:00:00"}',
        b'{"uid":"A1","device_id":"d1","waktu":"2024-01-08T07:00:59"}',
        b'{bad',
        b'',
        b'[1,2]',
        b'{"uid":"A1","device_id":"d1","waktu":"2024-01-08 07:00:59"}\n',
    ]
    rows = [(b, _sign(b)) for b in bodies] + [(bodies[0], _sign(bodies[0]).upper()), (bodies[0], None),
                                               (bodies[0] + b" ", _sign(bodies[0]))]
    got = ingest.parse_requests(_requests(spark, rows), KEY).collect()
    for (b, s), r in zip(rows, sorted(got, key=lambda r: r.received_at)):
        assert (r.outcome, r.uid, r.device_id, r.waktu, r.tap_ts) == reference_outcome(b, s, KEY), b
    outcomes = [r.outcome for r in sorted(got, key=lambda r: r.received_at)]
    assert outcomes == ["accepted", "accepted", "payload", "time", "time", "time", "payload", "payload", "payload",
                        "accepted", "signature", "signature", "signature"]


def test_register_touch_append(spark, sf001):
    req = read_table(spark, sf001, "tap_requests")
    cards, taps, devices = (read_table(spark, sf001, n) for n in ("cards", "taps", "devices"))
    parsed = ingest.parse_requests(req, KEY).cache()
    ref = [(reference_outcome(bytes(r.body), r.signature, KEY), r.received_at) for r in req.collect()]
    known = {r.uid for r in cards.collect()}
    first = {}
    for (o, uid, *_), at in ref:
        if o in ("accepted", "time") and uid not in known:
            first[uid] = min(first.get(uid, at), at)
    new_cards = ingest.register_cards(cards, parsed)
    added = {r.uid: r for r in new_cards.collect() if r.uid not in known}
    assert set(added) == set(first)
    assert all(added[u].created_at == first[u] and added[u].student_id is None for u in first)
    assert new_cards.select("card_id").distinct().count() == new_cards.count()
    assert ingest.register_cards(new_cards, parsed).count() == new_cards.count()

    accepted = sum(1 for (o, *_), _ in ref if o == "accepted")
    history = ingest.append_taps(taps, parsed)
    assert history.count() == taps.count() + accepted
    top = taps.agg(F.max("tap_id")).first()[0]
    new = history.filter(F.col("tap_id") > top).orderBy("tap_id").collect()
    assert len(new) == accepted and len({r.tap_id for r in new}) == accepted

    seen = {}
    for (o, uid, dev, *_), at in ref:
        if o == "accepted":
            seen[dev] = max(seen.get(dev, at), at)
    touched = {r.device_id: r for r in ingest.touch_devices(devices, parsed).collect()}
    for dev, at in seen.items():
        assert touched[dev].last_seen == at
    assert len({r.id for r in touched.values()}) == len(touched)


def test_ingest_golden_cases(spark, scratch):
    # made-up requests signed with a made-up test key
    key = "secret"
    good = b'{"uid":"A1","device_id":"d1","waktu":"2024-01-08 07:00:59"}'
    unknown = b'{"uid":"NEW1","device_id":"d9","waktu":"2024-01-08 07:05:00"}'
    bad_date = b'{"uid":"NEW2","device_id":"d1","waktu":"2024-02-30 07:00:00"}'
    t_sep = b'{"uid":"NEW3","device_id":"d1","waktu":"2024-01-08T07:00:59"}'
    def sig(body):
        return hmac.new(key.encode(), body, hashlib.sha256).hexdigest()

    assert sig(good) == "960ef899e0b26349fa1056f36134f8657e451c16424f4616ddb333524c13f4e8"
    rows = [(good, sig(good)), (good, sig(good)), (unknown, sig(unknown)), (good, sig(good).upper()),
            (b"{bad", sig(b"{bad")), (bad_date, sig(bad_date)), (t_sep, sig(t_sep))]
    req = _requests(spark, rows)
    t0 = dt.datetime(2024, 1, 1)
    cards = spark.createDataFrame([(1, "A1", 1, t0, t0)], SCHEMAS["cards"])
    taps = spark.createDataFrame([(10, "A1", "d1", dt.datetime(2024, 1, 7, 7, 0))], SCHEMAS["taps"])
    devices = spark.createDataFrame([(1, "d1", t0)], SCHEMAS["devices"])
    parsed = ingest.parse_requests(req, key).cache()
    assert [r.outcome for r in parsed.orderBy("received_at").collect()] == [
        "accepted", "accepted", "accepted", "signature", "payload", "time", "time"]
    assert sorted(r.uid for r in ingest.register_cards(cards, parsed).collect()) == ["A1", "NEW1", "NEW2", "NEW3"]
    history = ingest.append_taps(taps, parsed).orderBy("tap_id").collect()
    assert [(r.tap_id, r.uid) for r in history] == [(10, "A1"), (11, "A1"), (12, "A1"), (13, "NEW1")]
    touched = {r.device_id: r.last_seen for r in ingest.touch_devices(devices, parsed).collect()}
    assert set(touched) == {"d1", "d9"} and touched["d1"] == dt.datetime(2024, 12, 16, 0, 0, 1)


def test_batched_signature_check_agrees(spark, sf001):
    req = read_table(spark, sf001, "tap_requests")
    a = ingest.verify_signatures(req, KEY).select("body", "signature", "valid").collect()
    b = ingest.verify_signatures(req, KEY, key_in_plan=False).select("body", "signature", "valid").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    plan = ingest.verify_signatures(req, KEY, key_in_plan=False)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan


def test_source_column_names_map_to_ours(spark):
    from rollcall.sources.jdbc import rename_source_columns

    # a made-up row with the application's column names
    raw = spark.createDataFrame([(7, "A1", "d1", "2024-01-08 07:00:59")], "id long, uid string, device_id string, "
                                                                          "waktu string")
    out = rename_source_columns(raw, "taps")
    assert out.dtypes == [("tap_id", "bigint"), ("uid", "string"), ("device_id", "string"), ("tap_ts", "timestamp_ntz")]
    assert out.first().tap_ts == dt.datetime(2024, 1, 8, 7, 0, 59)
