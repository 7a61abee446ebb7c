"""Log ETL: app, gateway and search logs checked against plain-Python versions of the rules."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.operators import logs as L
from shoplens.plans import logs as P

JAVA_SPACE = "[ \t\n\x0b\f\r]"
ENVELOPE = {"requestTimestamp", "method", "app_com", "com", "task", "client"}


def _object(text):
    def hook(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)
    try:
        obj = json.loads(text, object_pairs_hook=hook, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _text(v):
    return v if isinstance(v, str) or v is None else json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _body(obj):
    kept = {k: obj[k] for k in sorted(obj) if k not in ENVELOPE}
    return json.dumps(kept, separators=(",", ":"), ensure_ascii=False)


def app_line(line):
    """Plain-Python app log rules: ('ok', row) or ('reject', reason)."""
    start, end = line.find("{"), line.rfind("}")
    obj = None
    if start >= 0 and end > start:
        obj = _object(line[start:end + 1])
        if start == 0 or end == len(line) - 1 or obj is None:
            return "reject", "bad_payload"
        rest = line[:start] + line[end + 2:]
    else:
        rest = line
    rest = re.sub(JAVA_SPACE + "+$", "", rest)
    fields = re.split(JAVA_SPACE, rest) if rest else [""]
    if len(fields) < 7:
        return "reject", "too_few_fields"
    date, time = fields[0], fields[1]
    try:
        ok = re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date) and dt.date.fromisoformat(date)
    except ValueError:
        ok = False
    if not ok:
        return "reject", "bad_date"
    if not re.fullmatch(r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", time):
        return "reject", "bad_time"
    f = [None if x == "null" else x for x in fields]
    return "ok", (f"{date} {time}", f[2], f[3], f[4], f[5],
                  _text(obj.get("app_com")) if obj else None, _text(obj.get("task")) if obj else None,
                  _body(obj) if obj is not None else None, f[6], date)


def _day_lines(spark, tables_dir, name="20260315.log"):
    return [r.value for r in spark.read.parquet(f"{tables_dir}/app_log_lines.parquet")
            .filter(f"file_name = '{name}'").collect()]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_app_daily_load_and_rejects(spark, request, folder):
    tables = request.getfixturevalue(folder)
    lines = _day_lines(spark, tables)
    want_ok = Counter(r for kind, r in map(app_line, lines) if kind == "ok")
    want_bad = Counter((line, r) for line, (kind, r) in zip(lines, map(app_line, lines)) if kind == "reject")
    got = P.app_log_daily_load(spark, tables)
    got_ok = Counter(tuple(r)[:10] for r in got.collect())
    assert {r.dt for r in got.collect()} <= {"2026-03-15"}
    assert got_ok == want_ok
    rejects = P.app_log_rejects(spark, tables)
    assert Counter((r.value, r.reason) for r in rejects.collect()) == want_bad
    assert sum(got_ok.values()) + rejects.count() == len(lines)


def test_payload_bodies(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/app_log_lines.parquet").collect()
    want = Counter()
    for r in rows:
        start, end = r.value.find("{"), r.value.rfind("}")
        if start >= 0 and end > start:
            obj = _object(r.value[start:end + 1])
            if obj is not None:
                want[(r.value, _body(obj))] += 1
    got = Counter((r.value, r.body) for r in P.app_payload_body(spark, sf001).collect())
    assert got == want


def test_rerun_leaves_table_unchanged(spark, sf0001, scratch_dir):
    table, quarantine = f"{scratch_dir}/t", f"{scratch_dir}/q"
    first = sorted(map(tuple, P.app_log_daily_load(spark, sf0001, table_path=table, quarantine_path=quarantine).collect()))
    P.app_log_daily_load(spark, sf0001, run_date="2026-03-14", table_path=table, quarantine_path=quarantine)
    again = sorted(map(tuple, P.app_log_daily_load(spark, sf0001, table_path=table, quarantine_path=quarantine).collect()))
    assert first == again
    days = {r.dt for r in spark.read.parquet(table).select("dt").distinct().collect()}
    assert len(days) == 2


UA = [
    ("Mozilla/5.0 (Linux; Android 9; Acme X1 Build/A1; wv) Chrome/70.0 NetType/WIFI", "Android", "Acme X1", "WIFI", "android", 0),
    ("Mozilla/5.0 (Linux; Android 9; Acme X1 Build/A1) Chrome/70.0", "Android", "Acme X1", None, "android", 0),
    ("Mozilla/5.0 (iPhone; CPU iPhone OS 12_1 like Mac OS X) shopapp", "iPhone", "iPhone", None, "ios", 1),
    ("Mozilla/5.0 (iPad; CPU OS 12_1 like Mac OS X) NetType/4G Language/en", "iPad", "iPad", "4G", "ios", 0),
    ("curl/8.0", "others", None, None, "android", 0),
]


def test_gateway_lines(spark):
    # Invented request lines for the test.
    lines = []
    for ua, *_ in UA:
        payload = {"header": {"storeid": "s1", "user-agent": ua, "referer": "https://example.com/"},
                   "Body": None, "url": "shop/p1", "params": ["shop", "p1"], "route": "detail",
                   "customer": "c1", "mdop": "m1", "adtag": ""}
        lines.append(("wx-2024-01-05.log", f"[2024-01-05 10:28:53] {L.GATEWAY_MARKER} {json.dumps(payload)}"))
    lines.append(("wx-2024-01-05.log", "[2024-01-05 10:28:54] production.INFO: 返回结果 {\"code\":0}"))
    lines.append(("wx-2024-01-05.log", f"[2024-01-05 10:28:55] {L.GATEWAY_MARKER} {{\"url\":\"x\"}}"))
    df = spark.createDataFrame(lines, "file_name string, value string")
    got = L.parse_gateway_log(df).collect()
    assert len(got) == len(UA)
    for row, (ua, os_family, model, net, platform, source) in zip(got, UA):
        assert (row.user_agent, row.os_family, row.phone_model, row.network, row.apptypeplatform, row.source) == \
            (ua, os_family, model, net, platform, source)
        assert row.task == "detail" and row.body == '["shop", "p1"]' and row.request_time == "10:28:53" and row.request_date == "2024-01-05"


def test_gateway_text_round_trip(spark, sf001):
    rows = P.gateway_requests(spark, sf001).collect()
    lines = [r.line for r in P.gateway_log_text_export(spark, sf001).collect()]
    assert len(lines) == len(rows)
    back = Counter(tuple(None if v == "null" else v for v in line.split("\t")) for line in lines)
    assert all(len(k) == 18 for k in back)
    want = Counter(tuple(None if v is None else re.sub("[\t\n\r]", " ", str(v)) for v in r) for r in rows)
    assert back == want


def _search_brute(message_lines, names):
    out = {}
    for (doc, no, line) in message_lines:
        if "-{" not in line:
            continue
        try:
            obj = json.loads("{" + line.split("-{", 1)[1])
        except ValueError:
            continue
        if not isinstance(obj, dict) or obj.get("proId") is None:
            continue
        t = obj.get("time")
        try:
            ms = int(str(t))
        except (TypeError, ValueError):
            continue
        local = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms, hours=8)
        tokens = [x.strip() for x in (obj.get("storeId") or "").split(",") if x.strip()]
        front = [t for t in tokens if "F_" in t]
        cloud = [t for t in tokens if "F_" not in t and "C_" in t]
        plain = [t for t in tokens if "F_" not in t and "C_" not in t]
        tagged = [t for t in tokens if "F_" in t or "C_" in t]
        untag = lambda t: t.replace("F_", "", 1) if "F_" in t else t.replace("C_", "", 1)
        store = plain[-1] if plain else (untag(tagged[-1]) if tagged else None)
        ids = obj["proId"] or None
        found = [names[i] for i in ids.split(",") if i in names] if ids else None
        out[(doc, no)] = (obj.get("customerId"), obj.get("keyword"), local.strftime("%Y-%m-%d %H:%M:%S"),
                          store, front[-1].replace("F_", "", 1) if front else None,
                          cloud[-1].replace("C_", "", 1) if cloud else None, ids, found)
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_search_rules(spark, request, folder):
    tables = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{tables}/search_docs.parquet").collect()
    msg_lines = [(d.doc_id, i, line) for d in docs for i, line in enumerate(d.message.split("\n"))]
    names = {}
    for p in spark.read.parquet(f"{tables}/products.parquet").collect():
        if p.content_name is not None:
            names[p.id] = min(names.get(p.id, p.content_name), p.content_name)
    want = _search_brute(msg_lines, names)
    parsed = {(r.doc_id, r.line_no): r for r in P.search_log_parse(spark, tables).collect()}
    stores = {(r.doc_id, r.line_no): r for r in P.store_id_resolution(spark, tables).collect()}
    prods = {(r.doc_id, r.line_no): r for r in P.search_product_names(spark, tables).collect()}
    assert set(parsed) == set(want)
    for key, w in want.items():
        p = parsed[key]
        assert (p.customer_id, p.keyword, p.create_time, p.product_ids) == (w[0], w[1], w[2], w[6])
        if key in stores:
            s = stores[key]
            assert (s.store_id, s.front_store_id, s.cloud_store_id) == (w[3], w[4], w[5])
        assert prods[key].product_names == w[7]
    explode = P.message_line_explode(spark, tables)
    assert explode.count() == len(msg_lines)


def test_search_day_load_ids_are_unique_and_stable(spark, sf001, scratch_dir):
    table = f"{scratch_dir}/searches"
    first = P.search_log_daily_load(spark, sf001, table_path=table).collect()
    again = P.search_log_daily_load(spark, sf001, table_path=table).collect()
    assert len({r.id for r in first}) == len(first) > 0
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    empty = P.search_log_daily_load(spark, sf001, day="2030-01-01", table_path=table)
    assert empty.count() == 0


def test_word_counts_order(spark, sf001):
    rows = P.search_word_counts(spark, sf001).collect()
    keys = [(-r.n, r.word) for r in rows]
    assert keys == sorted(keys) and rows[0].n >= rows[-1].n


def _agent(ua):
    os_family = next((k for k in ("Android", "iPhone", "iPad") if k in ua), "others")
    model = None
    if "Linux" in ua and "Android" in ua:
        m = re.search(r"\(([^)]*)\)", ua)
        segs = (m.group(1) if m else "").split(";")
        built = [s for s in segs if "Build/" in s]
        if built:
            model = built[0].split("Build/", 1)[0].strip()
        elif len(segs) >= 2:
            model = segs[-2].strip()
    elif "iPad" in ua:
        model = "iPad"
    elif "iPhone" in ua:
        model = "iPhone"
    net = re.search(r"NetType/(\S+)", ua)
    return os_family, model, net.group(1) if net else None


def _as_written(text, key):
    """The text of the last value under a top-level key of a JSON object."""
    decoder, at, found = json.JSONDecoder(), text.index("{") + 1, None
    while True:
        while text[at] in " \t\n\r,":
            at += 1
        if text[at] == "}":
            return found
        name, at = decoder.raw_decode(text, at)
        at = text.index(":", at) + 1
        while text[at].isspace():
            at += 1
        _, end = decoder.raw_decode(text, at)
        found, at = text[at:end] if name == key else found, end


def gateway_line(value):
    """Plain-Python gateway rules; None when the line gives no row."""
    if L.GATEWAY_MARKER not in value:
        return None
    obj = _object(value.split(L.GATEWAY_MARKER, 1)[1].strip())
    if obj is None or not isinstance(obj.get("header"), dict):
        return None
    header = obj["header"]
    ua = header.get("user-agent")
    if not isinstance(ua, str) or ua == "":
        return None
    head, payload = value.split(L.GATEWAY_MARKER, 1)
    ts = re.search(r"\[(\d{4}-\d\d-\d\d) (\d\d:\d\d:\d\d)\]", head)
    if not ts:
        return None
    params = obj.get("params")
    params = _as_written(payload, "params") if isinstance(params, (dict, list)) else _text(params)
    body = obj.get("Body")
    body = _text(body) if body is not None else None
    if body is not None and (body.strip() == "" or body in ("null", "NULL")):
        body = None
    joined = None if params is None and body is None else (params or "") + (body or "")
    os_family, model, net = _agent(ua)
    platform = _text(header.get("apptypeplatform")) or ""
    return (ts[2], _text(header.get("storeid")), _text(obj.get("customer")),
            platform if platform.strip() else "ios" if ("iPhone" in ua or "iPad" in ua) else "android", _text(obj.get("route")), joined,
            _text(obj.get("url")), _text(header.get("x-requested-with")), ua, _text(header.get("referer")),
            _text(obj.get("mdop")), _text(obj.get("adtag")), 1 if "shopapp" in ua else 0, os_family, model,
            net, ts[1])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_gateway_rules(spark, request, folder):
    tables = request.getfixturevalue(folder)
    values = [r.value for r in spark.read.parquet(f"{tables}/gateway_log_lines.parquet").collect()]
    want = Counter(g for g in map(gateway_line, values) if g is not None)
    cols = [c for c in L.GATEWAY_COLUMNS if c != "browser_info"]
    got = Counter(tuple(r) for r in P.gateway_requests(spark, tables).select(*cols).collect())
    assert got == want


def test_number_spellings_survive_at_every_depth(spark):
    # An invented payload; its strings hold text that looks like numbers.
    payload = ('{"task": "t", "a": 1.50, "b": 1e3, "c": [1.0, {"x": -1.10}], "d": 1234567890123456789012345678901234567890123,'
               ' "e": "say \\": 2.50, {", "f": {"1.0": 3.00}, "g": null, "h": true}')
    df = spark.createDataFrame([(payload,), ('{"a": 01}',), ("{}",)], "p string")
    got = [r.body for r in df.select(L.strip_keys(F.col("p")).alias("body")).collect()]
    assert got == ['{"a":1.50,"b":1e3,"c":[1.0,{"x":-1.10}],"d":1234567890123456789012345678901234567890123,'
                   '"e":"say \\": 2.50, {","f":{"1.0":3.00},"g":null,"h":true}', None, "{}"]


def test_gateway_days_can_be_loaded_in_any_order(spark, sf0001, scratch_dir):
    whole = P.gateway_log_daily_load(spark, sf0001)
    want = Counter(map(tuple, whole.collect()))
    days = sorted({r.request_date for r in whole.select("request_date").distinct().collect()})
    for day in [*reversed(days), days[0]]:
        table = P.gateway_request_daily_partition(spark, sf0001, [day], f"{scratch_dir}/days")
    assert Counter(map(tuple, table.select(*whole.columns).collect())) == want


def test_store_traffic_adds_up_to_the_logs(spark, sf001):
    rows = P.store_daily_traffic(spark, sf001).collect()
    gateway = P.gateway_requests(spark, sf001).where("store_id != ''").select("store_id", "request_date", "customer_id").collect()
    assert sum(r.gateway_requests for r in rows) == len(gateway)
    assert len({(r.store_id, r.day) for r in rows}) == len(rows)
    per_day = Counter((r.store_id, r.request_date) for r in gateway)
    assert all(r.gateway_requests == per_day[r.store_id, r.day] for r in rows)
    searches = P.store_id_resolution(spark, sf001).where("store_id != ''").count()
    assert sum(r.searches for r in rows) == searches
    assert all(r.customers <= r.app_requests + r.gateway_requests + r.searches for r in rows)


def test_gateway_lines_keep_spellings_platforms_and_need_a_time(spark):
    # invented request lines
    def line(head, payload):
        return ("wx-2024-01-05.log", f"{head} {L.GATEWAY_MARKER} {payload}")

    agent = '"header": {"user-agent": "curl/8.0", "apptypeplatform": "%s"}'
    lines = [line("[2024-01-05 10:28:53]", '{"x": {"params": 1}, "params": {"a": 1.50, "b": ["}", {"c": 1e3}]}, ' + agent % "wap" + "}"),
             line("[2024-01-05 10:28:54]", '{"params": [ ], "Body": "{}", ' + agent % " " + "}"),
             line("", '{"params": [], ' + agent % "wap" + "}"), line("[today]", '{"params": [], ' + agent % "wap" + "}")]
    rows = L.parse_gateway_log(spark.createDataFrame(lines, "file_name string, value string")).collect()
    assert [(r.request_date, r.request_time, r.apptypeplatform, r.body) for r in rows] == [
        ("2024-01-05", "10:28:53", "wap", '{"a": 1.50, "b": ["}", {"c": 1e3}]}'), ("2024-01-05", "10:28:54", "android", "[ ]{}")]


def test_catching_up_equals_the_daily_loads(spark, sf0001, scratch_dir):
    lines = spark.read.parquet(f"{sf0001}/app_log_lines.parquet")
    lines.write.partitionBy("file_name").text(f"{scratch_dir}/in")
    # a made-up day whose lines are all invalid
    spark.createDataFrame([("not a log line",), ("",)], "value string").write.text(f"{scratch_dir}/in/file_name=20260401.log")
    paths = {"table_path": f"{scratch_dir}/t", "quarantine_path": f"{scratch_dir}/q"}
    first = P.app_log_catch_up(spark, f"{scratch_dir}/in/file_name=", "2026-04-02", **paths).collect()
    table = Counter(map(str, spark.read.parquet(f"{scratch_dir}/t").collect()))
    assert P.app_log_catch_up(spark, f"{scratch_dir}/in/file_name=", "2026-04-02", **paths).collect() == first
    assert Counter(map(str, spark.read.parquet(f"{scratch_dir}/t").collect())) == table
    assert [r.day for r in first] == [str(dt.date(2026, 2, 28) + dt.timedelta(days=k)) for k in range(33)]
    for r in (first[0], first[5], first[15], first[-1]):
        want = _day_lines(spark, sf0001, r.day.replace("-", "") + ".log") if r.day < "2026-04" else ["not a log line", ""]
        kinds = [app_line(line) for line in want]
        loaded = [row for kind, row in kinds if kind == "ok"]
        assert tuple(r)[1:] == ("loaded" if want else "missing", len(want), len(loaded), len(want) - len(loaded), sum(x[-1] < r.day for x in loaded))


def test_empty_gateway_log_gives_an_empty_table(spark, sf0001, scratch_dir):
    spark.read.parquet(f"{sf0001}/gateway_log_lines.parquet").limit(0).write.parquet(f"{scratch_dir}/gateway_log_lines.parquet")
    assert P.gateway_request_daily_partition(spark, scratch_dir).count() == 0


def test_classified_lines_parse_like_plain_ones(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/app_log_lines.parquet").limit(200)
    for plain, classified in zip(L.parse_app_log(lines), L.parse_app_log(L.classify_app_lines(lines))):
        assert plain.columns == classified.columns and sorted(map(str, plain.collect())) == sorted(map(str, classified.collect()))


def test_a_filter_does_not_repeat_the_parsing(spark):
    lines = spark.createDataFrame([("20260315.log", "a")], "file_name string, value string")
    for rows in L.parse_app_log(lines):
        plan = rows.select(rows.columns[0])._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("parseJson") == 1


def test_a_body_parses_its_payload_once_whatever_its_keys(spark):
    plan = spark.range(1).select(L.strip_keys(F.concat(F.lit('{"a":1,"b":'), "id", F.lit("}"))).alias("body"))
    # once to tell whether it is valid, and once for the values
    assert plan.first().body == '{"a":1,"b":0}' and plan._jdf.queryExecution().analyzed().toString().count("try_parse_json") <= 4
