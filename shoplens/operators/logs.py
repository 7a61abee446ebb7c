"""Log ETL: app server lines, gateway request lines and search index messages.

All parsing is column expressions over a ``value`` line column, so it runs
in whole-stage code generation next to the scan, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import agents
from shoplens.functions.columns import null_text_to_null

#: Envelope keys removed from an app payload to leave its request body.
ENVELOPE_KEYS = ["requestTimestamp", "method", "app_com", "com", "task", "client"]

#: The gateway's marker of a request line.
GATEWAY_MARKER = "production.INFO: 传递参数"

APP_COLUMNS = ["request_time", "ip", "store_id", "customer_id", "apptypeplatform", "app_com",
               "task", "body", "mac_address", "request_date"]

GATEWAY_COLUMNS = ["request_time", "store_id", "customer_id", "apptypeplatform", "task", "body",
                   "url", "x_requested_with", "user_agent", "referer", "mdop", "adtag", "source",
                   "os_family", "phone_model", "browser_info", "network", "request_date"]

SEARCH_PAYLOAD_SCHEMA = ("customerId string, keyword string, time string, storeId string, "
                         "mobile string, proId string")

_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIME_RE = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


#: Marks numbers held as text while an object is rebuilt: a code point that no text may use for a character.
_NUMBER_MARK = "\ufdd0"
#: The next number outside strings, after everything that stands before it.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
#: A date and a time of day in brackets.
_BRACKETS = r"\[(\d{4}-\d{2}-\d{2}) +(\d{2}:\d{2}:\d{2})[^\]]*\]"
#: Objects and arrays nested in each other that a pattern follows.
_DEPTH = 12
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def _nested(depth: int) -> str:
    """Pattern of a JSON object or array up to a depth."""
    inner = f"|{_nested(depth - 1)}" if depth > 1 else ""
    return rf'(?>[\[{{](?:[^"\[\]{{}}]++|{_STRING}{inner})*+[\]}}])'


_NESTED = _nested(_DEPTH)
_VALUE = rf'(?:{_STRING}|{_NESTED}|[^"\[\]{{}},]++)'


def is_json_object(variant: Column) -> Column:
    """True when a parsed variant is a JSON object."""
    return F.startswith(F.schema_of_variant(variant), F.lit("OBJECT"))


def json_string(text: Column) -> Column:
    """A string as a JSON string literal (quotes and escapes)."""
    return F.regexp_replace(F.regexp_replace(F.to_json(F.array(text)), r"^\[", ""), r"\]$", "")


def json_as_written(payload: Column, key: str, parsed: Column) -> Column:
    """The object or array under a top-level key with its own spacing and number spellings.

    Other values, and those nested deeper than ``_DEPTH``, are ``parsed``.
    """
    written = F.regexp_extract(payload, rf'^\s*\{{\s*(?:{_STRING}\s*:\s*{_VALUE}\s*,\s*)*"{key}"\s*:\s*({_NESTED})\s*[,}}]', 1)
    return F.when(written != "", written).otherwise(parsed)


def strip_keys(payload: Column, keys: list[str] = ENVELOPE_KEYS) -> Column:
    """The JSON object without ``keys``, keys sorted, compact, values kept.

    Scalars are re-serialised from their parsed value; nested objects and
    arrays are kept as their own JSON text.  Numbers are parsed as marked
    strings, so each keeps its spelling (``1.50``, ``1e3``) at every depth.
    """
    marked = F.when(F.try_parse_json(payload).isNotNull(),
                    F.regexp_replace(payload, _NEXT_NUMBER, f'$1"{_NUMBER_MARK}$2"'))
    vmap = F.try_parse_json(marked).try_cast("map<string,variant>")
    smap = F.from_json(marked, "map<string,string>")

    def member(k: Column, v: Column, written: Column) -> Column:
        text = F.when(F.schema_of_variant(v).rlike("^(OBJECT|ARRAY)"), written).otherwise(F.to_json(v))
        return F.when(~k.isin(*keys), F.concat(json_string(k), F.lit(":"), text))

    # both maps are parsed once a row, not once a key
    members = F.array_sort(F.map_entries(F.map_zip_with(vmap, F.coalesce(smap, F.create_map().cast("map<string,string>")), member)))
    body = F.concat(F.lit("{"), F.array_join(members["value"], ","), F.lit("}"))
    return F.regexp_replace(body, f'"{_NUMBER_MARK}([^"]*)"', "$1")


def classify_app_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Attach the validation ``reason`` (null for valid lines) and parsed parts.

    Each step is a selection of its own, so that later ones share its result.
    The parts leave through ``inline``, because a filter on the reason would
    otherwise repeat all steps below it.
    """
    value = F.col(col)
    last = F.when(F.col("_end") > 0, F.length(value) - F.col("_end") + 1).otherwise(F.lit(0))
    cut = lines.select("*", F.instr(value, "{").alias("_start"), F.instr(F.reverse(value), "}").alias("_end")).select("*", last.alias("_last"))
    start, last = F.col("_start"), F.col("_last")
    has_payload = (start > 0) & (start < last)
    rest = F.when(has_payload, F.concat(F.substring(value, F.lit(1), start - 1), F.substr(value, last + 2))).otherwise(value)
    # Java's split drops trailing empty fields, so trailing white space adds none.
    split = cut.select("*", F.when(has_payload, F.substring(value, start, last - start + 1)).alias("_text"),
                       F.regexp_replace(rest, r"\s+$", "").alias("_rest")).select(
        "*", F.split("_rest", r"\s", -1).alias("_parts"), F.coalesce(is_json_object(F.try_parse_json("_text")), F.lit(False)).alias("_object"))
    payload_ok = (start > 1) & F.col("_object") & (last < F.length(value))
    n_fields = F.when(F.length("_rest") == 0, F.lit(1)).otherwise(F.size("_parts"))
    date, time = F.get("_parts", F.lit(0)), F.get("_parts", F.lit(1))
    date_ok = date.rlike(_DATE_RE) & (F.date_format(F.try_to_date(date, "yyyy-MM-dd"), "yyyy-MM-dd") == date)
    reason = (F.when(has_payload & ~payload_ok, F.lit("bad_payload"))
              .when(n_fields < 7, F.lit("too_few_fields"))
              .when(~F.coalesce(date_ok, F.lit(False)), F.lit("bad_date"))
              .when(~F.coalesce(time.rlike(_TIME_RE), F.lit(False)), F.lit("bad_time")))
    return split.select(*lines.columns, F.inline(F.array(F.struct(reason.alias("reason"), F.col("_text").alias("_payload"), F.col("_parts").alias("_fields")))))


def parse_app_log(lines: DataFrame, col: str = "value",
                  keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Split app log lines into (valid typed rows, rejected lines with a reason).

    Valid plus rejected rows are exactly the input lines.  Columns named in
    ``keep`` are carried into the valid rows after the parsed ones.  ``lines``
    may also be rows of ``classify_app_lines``, which aren't parsed again.
    """
    classified = lines if "_fields" in lines.columns else classify_app_lines(lines, col)
    fields = F.col("_fields")
    payload = F.col("_payload")

    def field(i: int) -> Column:
        return null_text_to_null(F.get(fields, i))

    obj = F.from_json(payload, "map<string,string>")
    valid = classified.filter(F.col("reason").isNull()).select(
        F.concat(F.get(fields, 0), F.lit(" "), F.get(fields, 1)).alias("request_time"),
        field(2).alias("ip"), field(3).alias("store_id"), field(4).alias("customer_id"),
        field(5).alias("apptypeplatform"),
        F.element_at(obj, F.lit("app_com")).alias("app_com"),
        F.element_at(obj, F.lit("task")).alias("task"),
        F.when(payload.isNotNull(), strip_keys(payload)).alias("body"),
        field(6).alias("mac_address"),
        F.get(fields, 0).alias("request_date"), *keep)
    rejected = classified.filter(F.col("reason").isNotNull()).drop("_payload", "_fields")
    return valid, rejected


def payload_bodies(lines: DataFrame, col: str = "value") -> DataFrame:
    """Lines whose first-{ to last-} text is a valid JSON object, with its body."""
    v = F.col(col)
    start = F.instr(v, "{")
    last = F.length(v) - F.instr(F.reverse(v), "}") + 1
    payload = F.when((start > 0) & (F.instr(F.reverse(v), "}") > 0) & (start < last),
                     F.substring(v, start, last - start + 1))
    parsed = F.try_parse_json(payload)
    return (lines.withColumn("_p", payload)
            .filter(F.try_parse_json(F.col("_p")).isNotNull() & is_json_object(F.try_parse_json(F.col("_p"))))
            .select("file_name", col, strip_keys(F.col("_p")).alias("body")))


def parse_gateway_log(lines: DataFrame, marker: str = GATEWAY_MARKER, app_marker: str = "shopapp",
                      col: str = "value") -> DataFrame:
    """Flatten gateway request lines into request rows with device attributes.

    The marker test runs before any parsing.  A date and time in brackets must
    stand before the marker's first occurrence, and a JSON object with a
    non-empty header user agent after it.
    """
    v = F.col(col)
    marked = lines.filter(F.contains(v, F.lit(marker)))
    pos = F.instr(v, marker)
    payload = F.trim(F.substr(v, pos + F.lit(len(marker))))
    before = F.substr(v, F.lit(1), pos - 1)
    schema = ("header struct<storeid:string, `user-agent`:string, referer:string, "
              "`x-requested-with`:string, apptypeplatform:string>, Body string, url string, params string, route string, "
              "customer string, mdop string, adtag string")
    parsed = (marked.withColumn("_payload", payload)
              .withColumn("_date", F.regexp_extract(before, _BRACKETS, 1)).withColumn("_time", F.regexp_extract(before, _BRACKETS, 2))
              .filter(F.col("_time") != "")
              .filter(is_json_object(F.try_parse_json(F.col("_payload"))))
              .withColumn("_j", F.from_json(F.col("_payload"), schema)))
    h = F.col("_j.header")
    ua = h.getField("user-agent")
    raw_body = F.col("_j.Body")
    body_ok = F.when(raw_body.isNotNull() & (F.trim(raw_body) != "") & ~raw_body.isin("null", "NULL"), raw_body)
    params = F.when(F.col("_j.params").isNotNull(), json_as_written(F.col("_payload"), "params", F.col("_j.params")))
    platform = F.when(F.trim(h.getField("apptypeplatform")) != "", h.getField("apptypeplatform"))
    body = F.when(params.isNull() & body_ok.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.coalesce(params, F.lit("")), F.coalesce(body_ok, F.lit(""))))
    return (parsed.filter(h.isNotNull() & ua.isNotNull() & (ua != ""))
            .select(F.col("_time").alias("request_time"), h.getField("storeid").alias("store_id"),
                    F.col("_j.customer").alias("customer_id"),
                    F.coalesce(platform, agents.platform_from_agent(ua)).alias("apptypeplatform"),
                    F.col("_j.route").alias("task"), body.alias("body"), F.col("_j.url").alias("url"),
                    h.getField("x-requested-with").alias("x_requested_with"), ua.alias("user_agent"),
                    h.getField("referer").alias("referer"), F.col("_j.mdop").alias("mdop"),
                    F.col("_j.adtag").alias("adtag"), agents.app_source(ua, app_marker).alias("source"),
                    agents.os_family(ua).alias("os_family"), agents.phone_model(ua).alias("phone_model"),
                    agents.browser_info(ua).alias("browser_info"), agents.network_type(ua).alias("network"),
                    F.col("_date").alias("request_date")))


def explode_messages(docs: DataFrame, col: str = "message", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per line of a multi-line message: doc_id, line_no, line and the columns in ``keep``."""
    return docs.select("doc_id", *keep, F.posexplode(F.split(F.col(col), "\n", -1)).alias("line_no", "line"))


def local_time_text(ms: Column, tz: str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch milliseconds as local wall-clock text in zone ``tz`` (session zone ignored)."""
    utc_wall = F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.date_format(F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall), fmt)


def parse_search_lines(lines: DataFrame, tz: str = "+08:00", keep: tuple[str, ...] = ()) -> DataFrame:
    """Search rows from message lines holding ``-{``.

    The payload is ``{`` plus the text after the first ``-{``; rows need a
    proId and a numeric time.  Empty product lists and mobiles become null.
    Columns named in ``keep`` follow the parsed ones.
    """
    line = F.col("line")
    payload = F.concat(F.lit("{"), F.substr(line, F.instr(line, "-{") + 2))
    j = F.from_json(payload, SEARCH_PAYLOAD_SCHEMA)
    parsed = (lines.filter(F.contains(line, F.lit("-{"))).withColumn("_j", j)
              .withColumn("time_ms", F.col("_j.time").try_cast("bigint"))
              .filter(F.col("_j.proId").isNotNull() & F.col("time_ms").isNotNull()))
    create_time = local_time_text(F.col("time_ms"), tz)
    return parsed.select(
        "doc_id", "line_no", F.col("_j.customerId").alias("customer_id"),
        F.col("_j.keyword").alias("keyword"), "time_ms", create_time.alias("create_time"),
        F.substring(create_time, 1, 10).alias("simple_date"), F.col("_j.storeId").alias("store_ids"),
        F.when(F.col("_j.proId") != "", F.col("_j.proId")).alias("product_ids"),
        F.when(F.col("_j.mobile") != "", F.col("_j.mobile")).alias("mobilephone"), *keep)


def _untag(token: Column, tag: str) -> Column:
    """Remove the first occurrence of ``tag`` from a token."""
    return F.regexp_replace(token, f"^(.*?){tag}", "$1")


def resolve_store_ids(col: Column) -> list[Column]:
    """Plain store, front warehouse (``F_``) and cloud store (``C_``) ids of a comma list.

    The last token of each kind wins, with its first tag removed; without a
    plain token the last tagged token stands in as the store.
    """
    tokens = F.filter(F.transform(F.split(col, ","), lambda t: F.trim(t)), lambda t: t != "")
    fronts = F.filter(tokens, lambda t: F.contains(t, F.lit("F_")))
    clouds = F.filter(tokens, lambda t: ~F.contains(t, F.lit("F_")) & F.contains(t, F.lit("C_")))
    plains = F.filter(tokens, lambda t: ~F.contains(t, F.lit("F_")) & ~F.contains(t, F.lit("C_")))
    tagged = F.filter(tokens, lambda t: F.contains(t, F.lit("F_")) | F.contains(t, F.lit("C_")))
    last_tagged = F.try_element_at(tagged, F.lit(-1))
    fallback = F.when(F.contains(last_tagged, F.lit("F_")), _untag(last_tagged, "F_")).otherwise(
        _untag(last_tagged, "C_"))
    front = _untag(F.try_element_at(fronts, F.lit(-1)), "F_")
    cloud = _untag(F.try_element_at(clouds, F.lit(-1)), "C_")
    store = F.coalesce(F.try_element_at(plains, F.lit(-1)), fallback)
    return [store.alias("store_id"), front.alias("front_store_id"), cloud.alias("cloud_store_id")]


def product_name_lookup(products: DataFrame) -> DataFrame:
    """One name per product id: the smallest non-null content_name."""
    return (products.filter(F.col("content_name").isNotNull()).groupBy("id")
            .agg(F.min("content_name").alias("name")))


def attach_product_names(searches: DataFrame, names: DataFrame,
                         key: tuple[str, ...] = ("doc_id", "line_no")) -> DataFrame:
    """Names of each search's product ids in list order, repeats kept.

    Unknown ids add nothing; a null id list gives null names.
    """
    key = list(key)
    exploded = searches.select(*key, F.posexplode(F.split(F.col("product_ids"), ",")).alias("_pos", "id"))
    named = (exploded.join(names, "id")
             .groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("_pos", "name"))).alias("_l"))
             .select(*key, F.transform("_l", lambda x: x["name"]).alias("_names")))
    out = searches.join(named, key, "left")
    return out.withColumn("product_names", F.when(F.col("product_ids").isNotNull(),
                                                  F.coalesce(F.col("_names"), F.array().cast("array<string>"))))\
        .drop("_names")
