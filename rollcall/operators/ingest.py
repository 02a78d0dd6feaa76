"""Ingesting signed tap requests: signature check, decoding, card registration, tap
append and reader last-seen upserts, plus reports on rejected and retried requests.

A request is ``(body BINARY, signature STRING, received_at TIMESTAMP)``.  Its outcome
is the first failing step: 'signature' (not the lower-case hex HMAC-SHA256 of the
raw body), 'payload' (not one JSON object, or uid / device_id / waktu present but
not a JSON string), 'time' (waktu is not ``yyyy-MM-dd H:mm:ss`` with optional
fractional seconds, or not a real date-time), else 'accepted'.  Key names match
ignoring case, a missing field reads as '' and escapes are decoded.  Everything is a
built-in expression: the body is parsed once into a VARIANT and read from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.clock import SCHOOL_ZONE, diff_micros, instant_micros, local_date, ntz_literal
from rollcall.functions.ids import assign_ids, max_id
from rollcall.functions.ranks import value_at_rank
from rollcall.functions.signing import signature_matches, signature_matches_batched

OUTCOMES = ("accepted", "signature", "payload", "time")

# accepted shape of the time text: date, one- or two-digit hour, optional fraction
WAKTU_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"

# fields of the request body
BODY_FIELDS = ("uid", "device_id", "waktu")


def hmac_sql(body: str, secret: str) -> str:
    """A DuckDB expression for the lower-case hex HMAC-SHA256 of a BLOB column (RFC 2104,
    with the key's inner and outer pads as BLOB literals)."""
    key = secret.encode("utf-8").ljust(64, b"\0")
    ipad = bytes(b ^ 0x36 for b in key).hex()
    opad = bytes(b ^ 0x5C for b in key).hex()
    return f"sha256(unhex('{opad}') || unhex(sha256(unhex('{ipad}') || {body})))"


# DuckDB statement of each request's signature check under the gate key
VERIFY_SIGNATURES_SQL = f"""
SELECT body, signature, received_at, coalesce(signature = {hmac_sql("body", "gate-demo-secret-2024")}, false) AS valid
FROM tap_requests
"""

def _json_field_sql(name: str) -> str:
    return f"list_filter(json_keys(txt), lambda x: lower(x) = '{name}')[-1]"


# DuckDB statement of each request with its outcome and decoded tap under the gate key,
# keeping the raw body and signature
DECODED_REQUESTS_SQL = f"""
WITH r AS (
  SELECT received_at, body, signature,
    coalesce(signature = {hmac_sql("body", "gate-demo-secret-2024")}, false) AS valid,
    try(decode(body)) AS txt
  FROM tap_requests
), j AS (
  SELECT *, coalesce(json_valid(txt) AND try(json_type(txt)) = 'OBJECT', false) AS is_obj FROM r
), k AS (
  SELECT *,
    CASE WHEN is_obj THEN {_json_field_sql("uid")} END AS k_uid,
    CASE WHEN is_obj THEN {_json_field_sql("device_id")} END AS k_dev,
    CASE WHEN is_obj THEN {_json_field_sql("waktu")} END AS k_waktu
  FROM j
), v AS (
  SELECT *,
    is_obj
      AND (k_uid IS NULL OR json_type(json_extract(txt, '$."' || k_uid || '"')) = 'VARCHAR')
      AND (k_dev IS NULL OR json_type(json_extract(txt, '$."' || k_dev || '"')) = 'VARCHAR')
      AND (k_waktu IS NULL OR json_type(json_extract(txt, '$."' || k_waktu || '"')) = 'VARCHAR') AS decoded,
    coalesce(json_extract_string(txt, '$."' || k_uid || '"'), '') AS d_uid,
    coalesce(json_extract_string(txt, '$."' || k_dev || '"'), '') AS d_dev,
    coalesce(json_extract_string(txt, '$."' || k_waktu || '"'), '') AS d_waktu
  FROM k
), t AS (
  SELECT *, CASE WHEN regexp_full_match(d_waktu, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?')
                 THEN try_cast(d_waktu AS TIMESTAMP) END AS ts
  FROM v
), o AS (
  SELECT *, CASE WHEN NOT valid THEN 'signature' WHEN NOT decoded THEN 'payload'
                 WHEN ts IS NULL THEN 'time' ELSE 'accepted' END AS outcome
  FROM t
)
SELECT received_at, body, signature, outcome,
  CASE WHEN valid AND decoded THEN d_uid END AS uid, CASE WHEN valid AND decoded THEN d_dev END AS device_id,
  CASE WHEN valid AND decoded THEN d_waktu END AS waktu, CASE WHEN outcome = 'accepted' THEN ts END AS tap_ts
FROM o
"""

# DuckDB statement of each request's outcome and decoded tap under the gate key
PARSE_TAPS_SQL = "WITH p AS (" + DECODED_REQUESTS_SQL + """)
SELECT received_at, outcome, uid, device_id, waktu, tap_ts FROM p
"""

_PARSED = "WITH p AS (" + DECODED_REQUESTS_SQL + ")"

# DuckDB statement of the rejected requests per school day (UTC+7), reader and reason
REQUEST_REJECT_REPORT_SQL = _PARSED + """,
d AS (SELECT *, CAST(CAST(received_at AS TIMESTAMP) + INTERVAL 7 HOUR AS DATE) AS day FROM p),
n AS (SELECT day, count(*) AS total FROM d GROUP BY day)
SELECT d.day, d.device_id, d.outcome, count(*) AS requests, count(*) / any_value(n.total) AS share
FROM d JOIN n USING (day) WHERE d.outcome <> 'accepted'
GROUP BY d.day, d.device_id, d.outcome
"""

# DuckDB statement of the number of requests per outcome
INGEST_OUTCOMES_SQL = _PARSED + """
SELECT outcome, count(*) AS requests FROM p GROUP BY outcome
"""

# DuckDB statement of the card registry after registering every uid of authentic, decodable requests
REGISTER_CARDS_SQL = _PARSED + """,
seen AS (
  SELECT uid, min(received_at) AS first_seen FROM p WHERE outcome IN ('accepted', 'time') GROUP BY uid
), new AS (
  SELECT s.* FROM seen s WHERE NOT EXISTS (SELECT 1 FROM cards c WHERE c.uid = s.uid)
)
SELECT card_id, uid, student_id, created_at, updated_at FROM cards
UNION ALL
SELECT (SELECT coalesce(max(card_id), 0) FROM cards) + row_number() OVER (ORDER BY first_seen, uid),
  uid, CAST(NULL AS BIGINT), first_seen, first_seen
FROM new
"""

# DuckDB statement of the reader registry after the accepted requests' last-seen upserts
TOUCH_DEVICES_SQL = _PARSED + """,
seen AS (SELECT device_id, max(received_at) AS seen_at FROM p WHERE outcome = 'accepted' GROUP BY device_id)
SELECT d.id, d.device_id, coalesce(s.seen_at, d.last_seen) AS last_seen
FROM devices d LEFT JOIN seen s USING (device_id)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM devices) + row_number() OVER (ORDER BY s.seen_at, s.device_id),
  s.device_id, s.seen_at
FROM seen s WHERE NOT EXISTS (SELECT 1 FROM devices d WHERE d.device_id = s.device_id)
"""

# DuckDB statement of the tap history with one new tap per accepted request, in receive order
APPEND_TAPS_SQL = _PARSED + ("""
SELECT tap_id, uid, device_id, tap_ts FROM taps
UNION ALL
SELECT (SELECT coalesce(max(tap_id), 0) FROM taps) + row_number() OVER (ORDER BY received_at, body, signature),
  uid, device_id, tap_ts
FROM p WHERE outcome = 'accepted'
""")

# DuckDB statement of the live feed: one JSON message per accepted request with the owner's name
LIVE_FEED_SQL = _PARSED + """
SELECT p.received_at, p.uid, s.name AS nama, p.device_id, p.waktu,
  CAST(json_object('uid', p.uid, 'nama', s.name, 'device_id', p.device_id, 'waktu', p.waktu) AS VARCHAR) AS message
FROM p LEFT JOIN cards c ON c.uid = p.uid AND c.student_id IS NOT NULL
LEFT JOIN students s ON s.student_id = c.student_id
WHERE p.outcome = 'accepted'
"""

# DuckDB statement of the request outcomes per UTC hour
LIVE_REJECT_COUNTS_SQL = _PARSED + """
SELECT date_trunc('hour', received_at) AS hour, outcome, count(*) AS requests FROM p GROUP BY 1, 2
"""

# DuckDB statement of reader last-seen times from accepted requests, online at 2024-12-20 09:00:00 UTC
LIVE_DEVICE_LAST_SEEN_SQL = "WITH t AS (" + TOUCH_DEVICES_SQL + """)
SELECT id, device_id, last_seen,
  epoch_us(TIMESTAMPTZ '2024-12-20 09:00:00+00') - epoch_us(last_seen) <= 30000000 AS online
FROM t
"""

# DuckDB statement of how long accepted taps took to reach the server, per reader and school-zone day
READER_DELIVERY_DELAY_SQL = _PARSED + """, d AS (
  SELECT CAST(timezone('UTC', received_at) + INTERVAL 7 HOUR AS DATE) AS day, device_id,
    (epoch_us(received_at) - epoch_us(tap_ts) + 25200000000) AS delay
  FROM p WHERE outcome = 'accepted')
SELECT day, device_id, count(*) AS requests, list_sort(list(delay))[CAST(ceil(count(*) / 2) AS BIGINT)] / 1000000 AS median_delay,
  max(delay) / 1000000 AS longest_delay, count(*) FILTER (delay < 0) AS ahead
FROM d GROUP BY day, device_id
"""

# DuckDB statement of the authentic requests received more than once with identical body and signature
RETRY_DUPLICATES_SQL = f"""
SELECT body, signature, count(*) AS copies, min(received_at) AS first_received, max(received_at) AS last_received
FROM tap_requests WHERE signature = {hmac_sql("body", "gate-demo-secret-2024")}
GROUP BY body, signature HAVING count(*) >= 2
"""


def verify_signatures(requests: DataFrame, secret: str, key_in_plan: bool = True) -> DataFrame:
    """Each request with ``valid`` = its signature is the lower-case hex MAC of its body.

    ``key_in_plan=False`` checks in Arrow batches on Python workers, keeping the key out
    of the query plan at the cost of a Python step."""
    check = (signature_matches("body", "signature", secret) if key_in_plan
             else signature_matches_batched("body", "signature", secret))
    return requests.select("body", "signature", "received_at", check.alias("valid"))


def _field(m, keys, name: str):
    """A field by its name in any letter case; of several spellings the last in the body counts."""
    named = F.filter(keys, lambda k: F.lower(k) == F.lit(name))
    value = F.try_element_at(m, F.try_element_at(named, F.lit(-1)))
    present = F.size(named) > 0
    is_text = F.schema_of_variant(value) == F.lit("STRING")
    text = F.when(present, F.try_variant_get(value, "$", "string")).otherwise(F.lit(""))
    return present, is_text, text


def _with_repeated_keys(text, keys):
    """The fields of one JSON object that repeats a key, which VARIANT does not allow; the last value counts.
    The brackets make anything after the object an error or a second element."""
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,variant>>", {"allowSingleQuotes": "false"})
    entries = F.map_entries(F.get(parsed, F.lit(0)))
    last = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"]))
    return F.when((F.size(keys) > F.size(F.array_distinct(keys))) & (F.size(parsed) == 1), F.map_from_entries(last))


def parse_requests(requests: DataFrame, secret: str) -> DataFrame:
    """Outcome and decoded fields of every request row (duplicates kept).

    Columns: body, signature, received_at, outcome, uid, device_id, waktu (NULL under
    'signature' or 'payload'), tap_ts (the wall-clock time, NULL unless accepted)."""
    valid = signature_matches("body", "signature", secret)
    text = F.try_validate_utf8(F.col("body").cast("string"))  # NULL unless the bytes are UTF-8
    # the parsed body and its keys are columns of their own, so that each body is parsed once
    df = requests.select("body", "signature", "received_at", valid.alias("_valid"), text.alias("_text"),
                         F.try_parse_json(text).alias("_v"), F.json_object_keys(text).alias("_keys"))
    v = F.col("_v")
    whole = F.when(F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)), F.try_variant_get(v, "$", "map<string,variant>"))
    m = F.when(v.isNull(), _with_repeated_keys(F.col("_text"), F.col("_keys"))).otherwise(whole)
    df = df.withColumn("_m", m).withColumn("_obj", F.col("_m").isNotNull())
    types_ok = F.lit(True)
    fields = {}
    for name in BODY_FIELDS:
        present, is_text, text = _field(F.col("_m"), F.col("_keys"), name)
        types_ok = types_ok & (~present | F.coalesce(is_text, F.lit(False)))
        fields[name] = text
    df = df.select("body", "signature", "received_at", "_valid", (F.col("_obj") & types_ok).alias("_decoded"),
                   *[fields[n].alias(f"_{n}") for n in BODY_FIELDS])
    ts = F.when(F.col("_waktu").rlike(WAKTU_PATTERN), F.col("_waktu").try_cast("timestamp_ntz"))
    df = df.withColumn("_ts", ts)
    outcome = (F.when(~F.col("_valid"), "signature").when(~F.col("_decoded"), "payload")
               .when(F.col("_ts").isNull(), "time").otherwise("accepted"))
    decoded = F.col("_valid") & F.col("_decoded")
    return df.select(
        "body", "signature", "received_at", outcome.alias("outcome"),
        *[F.when(decoded, F.col(f"_{n}")).alias(n) for n in BODY_FIELDS],
        F.when(outcome == "accepted", F.col("_ts")).alias("tap_ts"),
    )


def first_sightings(parsed: DataFrame) -> DataFrame:
    """Per uid of an authentic, decodable request ('accepted' or 'time'): its earliest receive time."""
    return (parsed.filter(F.col("outcome").isin("accepted", "time"))
            .groupBy("uid").agg(F.min("received_at").alias("first_seen")))


def unregistered(seen: DataFrame, cards: DataFrame) -> DataFrame:
    """The sightings whose uid no card has.  Every batch of requests asks this, so the registry is sorted
    where it is and not sent through the driver each time."""
    return seen.join(cards.select("uid").hint("merge"), "uid", "left_anti")


def register_cards(cards: DataFrame, parsed: DataFrame | None = None, sightings: DataFrame | None = None,
                   base_id=None) -> DataFrame:
    """The card registry plus one unowned card for every uid of an authentic, decodable
    request ('accepted' or 'time': a bad time still registers the card) that no card has.

    New cards are created at the earliest receive time of their uid and numbered after
    the current highest card_id in that order."""
    seen = first_sightings(parsed) if sightings is None else sightings
    new = unregistered(seen, cards)
    new = assign_ids(new, "card_id", ["first_seen", "uid"], max_id(cards, "card_id") if base_id is None else base_id)
    new = new.select("card_id", "uid", F.lit(None).cast("long").alias("student_id"),
                     F.col("first_seen").alias("created_at"), F.col("first_seen").alias("updated_at"))
    return cards.select("card_id", "uid", "student_id", "created_at", "updated_at").unionByName(new)


def new_taps(taps: DataFrame | None, parsed: DataFrame, base_id=None) -> DataFrame:
    """One new tap per accepted request row, retries and repeats included, numbered after
    the highest existing tap_id (or ``base_id``) in receive order."""
    acc = parsed.filter(F.col("outcome") == "accepted").select(
        "received_at", "uid", "device_id", "tap_ts", "body", "signature")
    base = max_id(taps, "tap_id") if base_id is None else base_id
    out = assign_ids(acc, "tap_id", ["received_at", "body", "signature"], base)
    return out.select("tap_id", "uid", "device_id", "tap_ts")


def append_taps(taps: DataFrame, parsed: DataFrame) -> DataFrame:
    """The whole new tap history: every existing tap unchanged plus the new taps."""
    return taps.select("tap_id", "uid", "device_id", "tap_ts").unionByName(new_taps(taps, parsed))


def device_sightings(parsed: DataFrame) -> DataFrame:
    """Per device_id of accepted requests: the latest receive time."""
    return (parsed.filter(F.col("outcome") == "accepted")
            .groupBy("device_id").agg(F.max("received_at").alias("seen_at")))


def touch_devices(devices: DataFrame, parsed: DataFrame | None = None, sightings: DataFrame | None = None,
                  given: DataFrame | None = None) -> DataFrame:
    """Upserts each reader's last-seen time with the latest receive time of its accepted
    requests; readers without accepted requests keep their row, new readers get new ids.

    ``given`` is the registry before the first batch of requests: a time that an earlier
    batch wrote gives way only to a later one."""
    seen = device_sightings(parsed) if sightings is None else sightings
    stored = devices.select("id", "device_id", "last_seen")
    if given is None:
        stored = stored.withColumn("batch_seen", F.lit(None).cast("timestamp"))
    else:
        stored = stored.join(given.select("device_id", F.col("last_seen").alias("given_seen")), "device_id", "left").withColumn(
            "batch_seen", F.when(~F.col("last_seen").eqNullSafe(F.col("given_seen")), F.col("last_seen"))).drop("given_seen")
    merged = stored.join(seen, "device_id", "full_outer")
    latest = F.when(F.col("seen_at").isNull(), F.col("last_seen")).otherwise(F.greatest("seen_at", "batch_seen"))
    known = merged.filter(F.col("id").isNotNull()).select("id", "device_id", latest.alias("last_seen"))
    fresh = merged.filter(F.col("id").isNull()).select("device_id", F.col("seen_at").alias("last_seen"))
    fresh = assign_ids(fresh, "id", ["last_seen", "device_id"], max_id(devices, "id"))
    return known.unionByName(fresh.select("id", "device_id", "last_seen"))


def request_reject_report(parsed: DataFrame) -> DataFrame:
    """Rejected requests per school-zone day, decoded device and reason, with their share
    of all requests received that day."""
    day = local_date("received_at")
    p = parsed.withColumn("day", day)
    totals = p.groupBy("day").agg(F.count(F.lit(1)).alias("_all"))
    rejects = (p.filter(F.col("outcome") != "accepted")
               .groupBy("day", "device_id", "outcome").agg(F.count(F.lit(1)).alias("requests")))
    return rejects.join(totals, "day", "inner").select(
        "day", "device_id", "outcome", "requests", (F.col("requests") / F.col("_all")).alias("share"))


def reader_delivery_delay(parsed: DataFrame) -> DataFrame:
    """Per reader and receive day: how long accepted taps took to reach the server, in seconds.

    ``ahead`` counts the taps whose reader's clock ran ahead of the server.  The median is the value at
    the middle position, the lower one of two, found without sorting a reader's taps."""
    tapped = F.convert_timezone(F.lit(SCHOOL_ZONE), F.lit("UTC"), F.col("tap_ts"))
    delay = instant_micros("received_at") - diff_micros(ntz_literal("1970-01-01 00:00:00"), tapped)
    rows = parsed.filter(F.col("outcome") == "accepted").select(local_date("received_at").alias("day"), "device_id", delay.alias("delay")).checkpoint()
    keys = ["day", "device_id"]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("requests"), F.max("delay").alias("longest"), F.count_if(F.col("delay") < 0).alias("ahead"))
    return counts.join(value_at_rank(rows, keys, "delay", F.ceil(F.col("n") / 2)), keys).select(
        *keys, "requests", (F.col("delay") / 1_000_000).alias("median_delay"), (F.col("longest") / 1_000_000).alias("longest_delay"), "ahead")


def retry_duplicates(requests: DataFrame, secret: str) -> DataFrame:
    """Authentic requests whose exact body and signature arrived more than once."""
    return (
        requests.filter(signature_matches("body", "signature", secret))
        .groupBy("body", "signature")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("first_received"),
             F.max("received_at").alias("last_received"))
        .filter(F.col("copies") >= 2)
    )


def outcome_counts(parsed: DataFrame) -> DataFrame:
    """Number of request rows per outcome that occurs."""
    return parsed.groupBy("outcome").agg(F.count(F.lit(1)).alias("requests"))
