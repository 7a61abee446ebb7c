"""Member cleansing: field clean-up, identity pairs and masking.

Identity numbers are masked in the same projection that parses them, so no
full number is ever written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEMBER_FIELDS = ["name", "customer_id", "user_define", "phone", "hobby", "created_at", "city_code",
                 "economy_strength", "id_card_info", "id_card", "associator_level",
                 "associator_expiry_date", "birthday", "is_from_employee"]

LIST_FIELDS = ("user_define", "hobby", "economy_strength")

#: Keys inside the identity pairs, in any case, whose values are identity numbers: those that hold one of these words.
ID_WORDS = ("id", "card", "passport", "permit", "licence", "license", "certificate")

#: Sex codes and their labels.
SEX_LABELS = {"F": "女", "M": "男"}

CLEAN_COLUMNS = MEMBER_FIELDS + ["sex", "address"]


def null_marker(c: Column) -> Column:
    """Empty fields and the whole-field text ``null`` become SQL NULL."""
    return F.when((c == "") | (c == "null"), F.lit(None).cast("string")).otherwise(c)


def mask_id(c: Column) -> Column:
    """Keep all but the last four characters, then ``****``; short values become ``****``."""
    return F.when(c.isNull(), c).when(F.length(c) <= 4, F.lit("****")).otherwise(
        F.concat(F.substr(c, F.lit(1), F.length(c) - 4), F.lit("****")))


def is_pair_list(info: Column) -> Column:
    """True when the identity field looks like ``{k=v, ...}``."""
    return F.startswith(info, F.lit("{")) & F.endswith(info, F.lit("}"))


def pair_value(info: Column, key: str) -> Column:
    """Value of ``key`` in ``{k=v, k=v}``: up to the next ``, `` or the closing brace.

    The first occurrence wins; empty values, missing keys and malformed
    fields give null.
    """
    raw = F.regexp_extract(info, rf"(?:^\{{|, ){key}=(.*?)(?:, |\}}$)", 1)
    val = F.trim(raw)
    return F.when(is_pair_list(info) & (val != ""), val)


def mask_pairs(info: Column) -> Column:
    """Mask identity numbers in the identity field, whatever form it has.

    The last four characters go of values whose key holds one of ``ID_WORDS``,
    and of every other run of nine or more digits (with an optional final X)
    or of letters and seven or more digits, be it under an unknown key, inside
    another value or alone.  Dates have eight digits at most and stay readable.
    """
    keyed = F.regexp_replace(info, r"(?i)((?:^\{|,)\s*[^=,{}]*(?:" + "|".join(ID_WORDS) + r")[^=,{}]*=\s*)([^,}]*?)[^,}]{1,4}(?=,|\}|$)", "$1$2****")
    lettered = F.regexp_replace(keyed, r"([A-Za-z]\d{3,})\d{3}[\dXx](?![\dXx*])", "$1****")
    return F.regexp_replace(lettered, r"(\d{5,})\d{3}[\dXx](?![\dXx*])", "$1****")


def sex_label(code: Column) -> Column:
    out = F.lit(None).cast("string")
    for k, v in reversed(list(SEX_LABELS.items())):
        out = F.when(code == F.lit(k), F.lit(v)).otherwise(out)
    return out


def split_member_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Lines with exactly 14 tab-separated fields (trailing empty fields count)."""
    parts = F.split(F.col(col), "\t", -1)
    return lines.withColumn("_f", parts).filter(F.size("_f") == len(MEMBER_FIELDS))


def clean_members(lines: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """The 16-column cleaned, masked member table from raw export lines."""
    split = split_member_lines(lines, col)
    f = {name: null_marker(F.get(F.col("_f"), i)) for i, name in enumerate(MEMBER_FIELDS)}
    for name in LIST_FIELDS:
        unwrapped = F.regexp_replace(f[name], r"^\[(.*)\]$", "$1")
        f[name] = F.when(unwrapped != "", unwrapped)
    # everything taken out of the identity field comes from its masked form
    info = mask_pairs(f["id_card_info"])
    f["birthday"] = F.coalesce(pair_value(info, "birthday"), f["birthday"])
    f["id_card"] = mask_id(f["id_card"])
    f["id_card_info"] = info
    cols = [f[name].alias(name) for name in MEMBER_FIELDS]
    cols += [sex_label(pair_value(info, "sex")).alias("sex"), pair_value(info, "address").alias("address")]
    return split.select(*keep, *cols)


def identity_pairs(lines: DataFrame, col: str = "value") -> DataFrame:
    """Sex code, birthday and address parsed from each member's identity pairs."""
    split = split_member_lines(lines, col)
    info = mask_pairs(F.get(F.col("_f"), 8))
    birthday = F.coalesce(pair_value(info, "birthday"), null_marker(F.get(F.col("_f"), 12)))
    return split.select("file_name", F.get(F.col("_f"), 1).alias("customer_id"),
                        pair_value(info, "sex").alias("sex_code"), birthday.alias("birthday"),
                        pair_value(info, "address").alias("address"))


def masked_identity(lines: DataFrame, col: str = "value") -> DataFrame:
    """Masked identity number and decoded sex of each member line."""
    split = split_member_lines(lines, col)
    info = F.get(F.col("_f"), 8)
    return split.select("file_name", F.get(F.col("_f"), 1).alias("customer_id"),
                        mask_id(null_marker(F.get(F.col("_f"), 9))).alias("id_card_masked"),
                        sex_label(pair_value(info, "sex")).alias("sex"))


def latest_profiles(cleaned: DataFrame) -> DataFrame:
    """One row per customer: the latest day's row, greatest line text on a tie.

    ``cleaned`` carries ``updated_day`` and the raw ``_line``; the line only
    breaks ties and is not returned.
    """
    w = Window.partitionBy("customer_id").orderBy(F.col("updated_day").desc(), F.col("_line").desc())
    return (cleaned.filter(F.col("customer_id").isNotNull())
            .withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .select("customer_id", *[c for c in CLEAN_COLUMNS if c != "customer_id"], "updated_day"))
