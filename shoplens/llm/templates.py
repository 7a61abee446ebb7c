"""Benchmark decontamination that also catches questions with changed numbers, names and units.

Texts are rewritten as templates: numbers, units and names become typed
placeholders.  Windows of templates are joined by their hash, and a match
counts only where each replaced value is exchanged for the same value throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import settle

WINDOW = 8
#: Literal words that a window needs: templates of placeholders alone say nothing.
LITERALS = 4
#: Windows in one alignment that are a leak in an item of any length: a passage of 20 words.
LONG_RUN = 13
#: Benchmark windows that a join may broadcast; more are joined by a shuffle.
BROADCAST_WINDOWS = 500_000
#: More than the words of any text.
_FORM_STEP = 1 << 32
#: Marks a name between rewriting steps; control characters don't occur inside words.
_MARK = "\x01"
#: What may stand between the digits of one number: 1,000 or 3.5.
_SEPARATORS = ".,'\u2019\u00a0\u202f"
#: Units of measure and currencies, as whole lower-case words.
UNITS = ("mm cm dm m km in ft yd mi mg g kg t oz lb lbs ml cl dl l gal ms s sec min h hr hrs hour hours day days week weeks month months "
         "year years minute minutes second seconds meter meters metre metres mile miles inch inches foot feet pound pounds gram grams "
         "kilogram kilograms liter liters litre litres dollar dollars cent cents euro euros usd eur gbp percent mph kmh kwh kw w v")


def tokens(text: Column) -> Column:
    """Words of a text without punctuation, except inside numbers; those that look like names carry a mark.

    A name is a capitalised word that follows a word or a comma, so not the first of a sentence.
    """
    named = F.regexp_replace(text, r"([\p{L}\p{N},;] )(?=\p{Lu}\p{Ll})", "$1" + _MARK)
    between = rf"[^\p{{L}}\p{{M}}\p{{N}}{_MARK}{_SEPARATORS}]+|(?<!\p{{N}})[{_SEPARATORS}]+|[{_SEPARATORS}]+(?!\p{{N}})"
    return F.split(F.trim(F.regexp_replace(named, between, " ")), " +")


def template(words: Column) -> Column:
    """The words joined by spaces, with placeholders for numbers, units after them, and names."""
    text = F.regexp_replace(F.array_join(words, " "), _MARK + "[^ ]+", "<name>")
    text = F.regexp_replace(F.lower(text), rf"(^| )\p{{N}}+(?:[{_SEPARATORS}]\p{{N}}+)*+(?= |$)", "$1<number>")
    text = F.regexp_replace(text, "(<number> )(?:" + "|".join(UNITS.split()) + ")(?= |$)", "$1<unit>")
    return F.split(text, " ")


def _shaped(texts: DataFrame) -> DataFrame:
    """Texts as words (as written) and shape (their template)."""
    split = texts.withColumn("words", tokens(F.coalesce("text", F.lit("")))).drop("text")
    return split.withColumn("shape", template(F.col("words")))


def _part(words: str, at: Column, width: Column | int) -> Column:
    return F.slice(words, at + 1, width)


def _key(form: str, at: Column, width: Column | int) -> Column:
    """The hash by which windows of a form are joined."""
    if form == "written":
        return F.xxhash64(F.lit(form), F.lower(F.translate(F.array_join(_part("words", at, width), " "), _MARK, "")))
    return F.xxhash64(_part("shape", at, width)) if form == "template" else F.xxhash64(F.lit(form), "shape")


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """The windows that stand for each item: item_id, item_at, width, form, key and their words and shape.

    Templates with enough literal words are used where an item has any.  Other
    items of full length are looked up as written, and other short ones only as a whole text.
    """
    own = _shaped(benchmark.select("item_id", "text").distinct()).where("array_join(shape, '') != ''")
    size = F.size("shape")
    own = own.withColumn("width", F.least(size, F.lit(WINDOW)))
    places = F.sequence(F.lit(0), size - F.col("width"))
    literal = lambda at: F.size(F.filter(_part("shape", at, F.col("width")), lambda w: ~w.startswith("<"))) >= LITERALS
    own = own.withColumn("telling", F.filter(places, literal)).withColumn(
        "form", F.when(F.size("telling") > 0, "template").when(size >= WINDOW, "written").otherwise("whole"))
    at, width = F.col("item_at"), F.col("width")
    keys = F.when(F.col("form") == "template", _key("template", at, width)).when(F.col("form") == "written", _key("written", at, width)).otherwise(_key("whole", at, width))
    return own.withColumn("item_at", F.explode(F.when(F.col("form") == "template", F.col("telling")).otherwise(places))).select(
        "item_id", "item_at", "width", "form", keys.alias("key"), _part("words", at, width).alias("item_words"), _part("shape", at, width).alias("item_shape"))


def _windows(texts: DataFrame, forms: list[tuple[str, int]]) -> DataFrame:
    """Every window of every text in each of the (form, width) that items have: at (its first word, from 0), width, key and shaped words."""
    size = F.size("shape")

    def starts(number: int, form: str, width: int) -> Column:
        # places of one form are numbered on from a multiple of _FORM_STEP
        first = F.lit(number * _FORM_STEP).cast("long")
        return F.when(size == width if form == "whole" else size >= width, F.sequence(first, first + size - width))

    spots = [starts(i, *form) for i, form in enumerate(forms)]
    none = F.array().cast("array<long>")
    every = spots[0] if len(spots) == 1 else F.concat(none, *[F.coalesce(s, none) for s in spots])
    shaped = _shaped(texts).withColumn("spot", F.explode(every)).withColumn("at", F.pmod("spot", F.lit(_FORM_STEP)).cast("int"))
    key = width_of = None
    for i, (form, width) in enumerate(forms):
        own, chosen = _key(form, F.col("at"), width), F.col("spot") >= i * _FORM_STEP
        key, width_of = (own, F.lit(width)) if key is None else (F.when(chosen, own).otherwise(key), F.when(chosen, width).otherwise(width_of))
    return shaped.withColumn("width", F.lit(WINDOW) if width_of is None else width_of).withColumn("key", F.xxhash64("at") if key is None else key)


def find_contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", least_share: float = 0.3) -> DataFrame:
    """Documents that hold a benchmark item, as written or with other numbers, names or units.

    Returns one row for each pair: ``key``, item_id, n_windows long (distinct
    item windows found), share double (of the item's windows), first_word int
    (where the longest match starts in the document) and reworded boolean (some
    window is there only with exchanged values).  Matches count together, also
    where words were put in or left out between them, if each has consistent
    values.  A pair counts if they hold at least ``least_share`` of the item's
    windows, or if one match has ``LONG_RUN`` windows.
    Items under eight words are matched in one piece; those with fewer than
    ``LITERALS`` literal words only by a document that holds nothing else, and
    longer items of numbers and names alone only as written.
    Clean documents give no row; null and empty texts match nothing.
    """
    items = settle(_item_windows(benchmark), "benchmark-windows")
    # a width up to WINDOW for each form
    forms = sorted((r["form"], r["width"]) for r in items.select("form", "width").distinct().collect())
    sizes = items.groupBy("item_id").agg(F.countDistinct("item_at").alias("windows"))
    small = items.count() <= BROADCAST_WINDOWS
    hint = F.broadcast if small else lambda df: df
    keys = hint(items.select("key").distinct())
    # only windows with a known key leave the scan, so texts are never shuffled
    found = _windows(docs.select(F.col(key).alias("id"), "text"), forms).join(keys, "key", "left_semi").select(
        F.col("id").alias(key), "at", "key", _part("words", F.col("at"), F.col("width")).alias("words"))
    pairs = found.join(hint(items), "key").withColumn("shift", F.col("at") - F.col("item_at"))
    slots = F.filter(F.zip_with("item_shape", F.arrays_zip("item_words", "words"), lambda s, w: F.when(
        s.startswith("<"), F.struct(s.alias("kind"), w["item_words"].alias("was"), w["words"].alias("now")))), lambda x: x.isNotNull())
    runs = pairs.withColumn("slots", slots).groupBy(key, "item_id", "shift").agg(
        F.array_sort(F.collect_set("item_at")).alias("places"), F.min("at").alias("first_word"),
        F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
    consistent = F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda x: F.struct(x["kind"], x["was"]))))
    as_written = ~F.exists("slots", lambda x: x["was"] != x["now"])
    together = lambda places: F.size(F.array_distinct(F.flatten(F.collect_set(places))))
    best = runs.where(consistent).groupBy(key, "item_id").agg(
        together(F.col("places")).alias("n_windows"), together(F.when(as_written, F.col("places"))).alias("n_as_written"),
        F.max(F.struct(F.size("places").alias("length"), (-F.col("first_word")).alias("before"))).alias("run"))
    share = F.col("n_windows") / F.col("windows")
    return best.join(hint(sizes), "item_id").where((share >= least_share) | (F.col("run.length") >= LONG_RUN)).select(
        key, "item_id", F.col("n_windows").cast("long").alias("n_windows"), share.alias("share"), (-F.col("run.before")).alias("first_word"),
        (F.col("n_as_written") < F.col("n_windows")).alias("reworded"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents whose text holds a benchmark item; all columns are kept.

    Decides by text: repeated and null ids do no harm, and null texts stay.
    """
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    held = docs.select(doc, F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_key"), "text")
    found = find_contamination(held.select("text_key", "text"), benchmark, "text_key").select("text_key").distinct()
    return held.drop("text").join(found, "text_key", "left_anti").select("doc.*")
