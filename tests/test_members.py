"""Member cleansing checked against a plain-Python version of the rules."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.plans import members as P

FIELDS = 14


def _pair(info, key):
    if info is None or not (info.startswith("{") and info.endswith("}")):
        return None
    m = re.search(r"(?:^\{|, )" + key + r"=(.*?)(?:, |\}$)", info)
    if not m:
        return None
    v = m.group(1).strip()
    return v or None


def _mask(v):
    if v is None:
        return None
    return "****" if len(v) <= 4 else v[:-4] + "****"


def clean(line):
    f = line.split("\t")
    if len(f) != FIELDS:
        return None
    f = [None if x in ("", "null") else x for x in f]
    for i in (2, 4, 7):
        if f[i] is not None:
            m = re.fullmatch(r"\[(.*)\]", f[i], flags=re.S)
            v = m.group(1) if m else f[i]
            f[i] = v or None
    info = f[8]
    sex = {"F": "女", "M": "男"}.get(_pair(info, "sex"))
    address = _pair(info, "address")
    f[12] = _pair(info, "birthday") or f[12]
    f[9] = _mask(f[9])
    return tuple(f) + (sex, address)


def test_daily_cleanse(spark, sf001, odd):
    for tables in (sf001, odd):
        lines = [r.value for r in spark.read.parquet(f"{tables}/member_lines.parquet")
                 .filter("file_name = 'vip_20260315'").collect()]
        want = Counter(c for c in map(clean, lines) if c is not None)
        got = Counter(tuple(r) for r in P.member_daily_cleanse(spark, tables).collect())
        assert got == want


def test_no_full_identity_number_is_output(spark, sf001):
    lines = [r.value for r in spark.read.parquet(f"{sf001}/member_lines.parquet").collect()]
    ids = {f[9] for f in (x.split("\t") for x in lines) if len(f) == FIELDS and len(f[9]) > 4 and f[9] != "null"}
    for df in (P.member_masking(spark, sf001), P.member_profile_upsert(spark, sf001)):
        for row in df.collect():
            for value in row:
                if isinstance(value, str):
                    assert not any(i in value for i in ids)


def test_identity_pairs(spark, sf001):
    lines = [r for r in spark.read.parquet(f"{sf001}/member_lines.parquet").collect()]
    want = Counter()
    for r in lines:
        f = r.value.split("\t")
        if len(f) == FIELDS:
            birthday = _pair(f[8], "birthday") or (None if f[12] in ("null", "") else f[12])
            want[(r.file_name, f[1], _pair(f[8], "sex"), birthday, _pair(f[8], "address"))] += 1
    got = Counter(tuple(r) for r in P.member_identity_expand(spark, sf001).collect())
    assert got == want


def test_upsert_day_by_day_equals_all_at_once(spark, sf0001, scratch_dir):
    lines = spark.read.parquet(f"{sf0001}/member_lines.parquet")
    days = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    table = f"{scratch_dir}/members"
    for name in days[:3] + days[1:2] + days[3:]:
        P.merge_member_day(spark, lines.filter(lines.file_name == name), table)
    stepwise = sorted(map(tuple, P.read_members(spark, table).collect()))
    at_once = sorted(map(tuple, P.current_profiles(lines).collect()))
    assert stepwise == at_once
    again = P.merge_member_day(spark, lines.filter(lines.file_name == days[-1]), table)
    assert sorted(map(tuple, again.collect())) == at_once


def test_identity_numbers_inside_pairs_are_masked(spark):
    # An invented member record whose identity pairs also carry the number.
    fields = ["Test User", "c1", "[]", "null", "[tea,chess]", "2024-01-05 10:00:00", "010", "[mid]",
              "{sex=F, id_card=000000199001020000, birthday=1990-01-02, address=Testville}",
              "000000199001020000", "2", "2025-01-05 23:59:59", "null", "null"]
    df = spark.createDataFrame([("vip_20240105", "\t".join(fields))], "file_name string, value string")
    from shoplens.operators import members as M
    row = M.clean_members(df).first()
    assert row.id_card == "00000019900102****"
    assert row.id_card_info == "{sex=F, id_card=00000019900102****, birthday=1990-01-02, address=Testville}"
    assert (row.sex, row.address, row.birthday, row.user_define, row.hobby) == ("女", "Testville", "1990-01-02", None, "tea,chess")
    assert "000000199001020000" not in "".join(str(v) for v in row)


def test_identity_numbers_are_masked_in_every_form(spark):
    from shoplens.operators.members import mask_pairs

    number = "11010119900307123X"  # made up for the test
    fields = [f"{{sex=F,id_card={number}}}", f"{{sex=F, paper={number}}}", number, f"{{id=a$1\\{number}, b}}",
              f"{{id_card={number},7, birthday=1990-03-07}}", "{birthday=19900307}", None]
    rows = spark.createDataFrame([(x,) for x in fields], "info string").select(mask_pairs("info").alias("m")).collect()
    masked = [r["m"] for r in rows]
    assert not any(m and number in m for m in masked)
    assert "1990-03-07" in masked[4] and masked[5] == "{birthday=19900307}" and masked[6] is None


def test_a_merge_that_fails_leaves_the_members_as_they_were(spark, sf0001, scratch_dir):
    lines, table = spark.read.parquet(f"{sf0001}/member_lines.parquet"), f"{scratch_dir}/members"
    want = sorted(map(tuple, P.merge_member_day(spark, lines, table).collect()))
    broken = lines.withColumn("value", F.when(F.length("value") > 0, F.raise_error(F.lit("stopped midway"))).otherwise(F.col("value")))
    with pytest.raises(Exception, match="stopped midway"):
        P.merge_member_day(spark, broken, table)
    assert sorted(map(tuple, P.read_members(spark, table).collect())) == want
    assert sorted(map(tuple, P.merge_member_day(spark, lines, table).collect())) == want


def test_no_column_holds_a_full_identity_number(spark):
    from shoplens.operators import members as M

    # numbers made up for the test, in places where they don't belong
    numbers = ["000000199001011234", "G12345678", "AB1234567"]
    infos = ["{address=Rd 5,id=000000199001011234}", "{idCard=G12345678, sex=F}", "{sex=M, passport=AB1234567}", "{note=AB1234567}",
             "{address=000000199001011234, birthday=000000199001011234, sex=M}", "{Travel Permit=G12345678, birthday=1990-01-02}"]
    rows = [("vip_20260315", "\t".join(["n", f"c{i}", "[]", "1", "[]", "t", "1", "[]", info, numbers[i % 3], "1", "d", "1990-01-02", "0"])) for i, info in enumerate(infos)]
    lines = spark.createDataFrame(rows, "file_name string, value string")
    for cleaned in (M.clean_members(lines), M.identity_pairs(lines)):
        assert not [v for r in cleaned.collect() for v in r for n in numbers if v and n in v]
    kept = {r["customer_id"]: r for r in M.clean_members(lines).collect()}
    assert kept["c0"]["address"] == "Rd 5,id=00000019900101****" and kept["c1"]["sex"] == "女" and kept["c5"]["birthday"] == "1990-01-02"


def _files(folder):
    import os
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_a_day_writes_only_the_buckets_it_touches(spark, sf0001, scratch_dir):
    from shoplens.sources.buckets import _current

    lines, table = spark.read.parquet(f"{sf0001}/member_lines.parquet"), f"{scratch_dir}/members"
    P.merge_member_day(spark, lines, table)
    before, files = _current(spark, table)[0], _files(table)
    one = lines.where("file_name = 'vip_20260315'").limit(1).checkpoint()
    P.merge_member_day(spark, one, table)
    after = _current(spark, table)[0]
    assert sum(before.get(k) != after.get(k) for k in {*before, *after}) == 1
    assert files.items() <= _files(table).items()


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_history_is_the_same_in_any_order(spark, request, folder, scratch_dir):
    from shoplens.operators.members import CLEAN_COLUMNS

    tables = request.getfixturevalue(folder)
    lines = spark.read.parquet(f"{tables}/member_lines.parquet")
    whole = P.member_profile_history(spark, tables)
    got = Counter(map(tuple, whole.collect()))
    # brute force over the cleaned lines of each day
    days = {}
    for r in sorted(P._cleaned_with_day(lines).collect(), key=lambda r: r["_line"]):
        if r.customer_id is not None and r.updated_day is not None:
            days.setdefault(r.customer_id, {})[r.updated_day] = tuple(r[c] for c in CLEAN_COLUMNS)
    want = Counter()
    for seen in days.values():
        changes = [(day, p) for k, (day, p) in enumerate(sorted(seen.items())) if k == 0 or p != sorted(seen.items())[k - 1][1]]
        for (day, p), (end, _) in zip(changes, [*changes[1:], (None, None)]):
            want[(*p, day, end)] += 1
    assert got == want
    current = {r.customer_id: r for r in P.current_profiles(lines).collect()}
    assert {r.customer_id: tuple(r)[:16] for r in whole.where("valid_to is null").collect()} == {
        k: tuple(r[c] for c in CLEAN_COLUMNS) for k, r in current.items() if r.updated_day}
    if folder == "sf0001":
        names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
        for part in (names[1::2], names[2:3], names[::2], names[1:2]):
            late = P.merge_member_history(spark, lines.where(F.col("file_name").isin(part)), f"{scratch_dir}/history")
        assert Counter(map(tuple, late.collect())) == want
        text = str(spark.read.option("recursiveFileLookup", True).parquet(f"{scratch_dir}/history/data").collect())
        ids = {f[9] for f in (r.value.split("\t") for r in lines.collect()) if len(f) == FIELDS and len(f[9]) > 4 and f[9] != "null"}
        assert not any(i in text for i in ids)
