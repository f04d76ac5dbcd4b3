"""Find benchmark questions in documents, also with other names, numbers or units put in.

Texts become templates: every number, name and unit turns into a placeholder of
its type, everything else into lower-case words. Windows of five template words
are joined by their hash. A document holds an item when it has enough of the
item's windows and its placeholders are filled consistently: one value of the
item must stand for one value of the document throughout, and the other way
round. Each occurrence in the document is judged on its own, so the same item
with other values further on does no harm.

All of it is SQL functions and joins. Only the document's own words are looked
at until a window matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import materialize

WINDOW_WORDS = 5
LEAST_COVERED = 0.8
LEAST_CONSISTENT = 0.8

#: Up to this many benchmark windows, some 20 MB, go to every executor; with more, documents are shuffled by window.
MOST_SENT_WINDOWS = 250_000

#: Units that follow a number: length, mass, volume, time, money, temperature, speed and shares.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons pound pounds ounce ounces ml l liter liters "
    "litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks month months "
    "year years dollar dollars cent cents euro euros usd eur gbp percent degrees celsius fahrenheit mph kmh"
).split()

_NUMBER = "<number>"
_UNIT = "<unit>"
_NAME = "<name>"

#: A word of letters or a number with its separators; a name is marked by the sign put before it.
_MARK = "\u0001"
_WORDS = rf"{_MARK}?[\p{{L}}\p{{M}}]+|[0-9]+(?:[.,][0-9]+)*"

#: A capitalised word that does not start a sentence. Words in capitals throughout are no names.
_NAMES = r"(?<=[\p{Ll}0-9,;:] )(?=\p{Lu}\p{Ll})"


def _words(text: Column, names: bool) -> Column:
    marked = F.regexp_replace(text, _NAMES, _MARK) if names else text
    return F.regexp_extract_all(marked, F.lit(_WORDS), F.lit(0))


def _template(words: str) -> Column:
    """Words with names, numbers and the units right after a number replaced by their type."""
    units = ", ".join(f"'{unit}'" for unit in UNITS)
    return F.expr(
        f"""transform({words}, (word, k) -> case
            when word between '0' and '9~' then '{_NUMBER}'
            when startswith(word, '{_MARK}') then '{_NAME}'
            when k > 0 and lower(word) in ({units}) and get({words}, k - 1) between '0' and '9~' then '{_UNIT}'
            else lower(word) end)"""
    )


def _first_names(words: str, template: str) -> Column:
    """The template with every capitalised word as a name, also where it starts a sentence."""
    return F.expr(
        f"""transform({words}, (word, k) -> if(word != get({template}, k) and word rlike r'^\\p{{Lu}}\\p{{Ll}}', '{_NAME}', get({template}, k)))"""
    )


def _windows(template: str) -> Column:
    """Hash of every run of five template words; a shorter text is one window."""
    following = ", ".join(f"get({template}, k + {n})" for n in range(1, WINDOW_WORDS))
    return F.expr(
        f"""case when size({template}) = 0 then array()
            when size({template}) < {WINDOW_WORDS} then array(xxhash64({template}))
            else transform(slice({template}, 1, size({template}) - {WINDOW_WORDS - 1}), (word, k) -> xxhash64(word, {following})) end"""
    )


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """Each item's windows with names replaced, with names kept as words, and with first words as names too.

    The second form meets documents in lower case or capitals, where names
    cannot be told from other words. The third (``first_names``) meets
    documents that are read alike, and finds people renamed at the start of a
    sentence.
    """
    items = benchmark.select(F.col("item_id").alias("item"), F.col("text").cast("string").alias("question")).where("item is not null and question is not null").distinct()
    forms = items.select("item", "question", F.xxhash64("question", F.lit(0)).alias("version"), _words(F.col("question"), True).alias("words")).unionByName(
        items.select("item", "question", F.xxhash64("question", F.lit(1)).alias("version"), _words(F.col("question"), False).alias("words"))
    )
    # Each step is kept, as Spark would otherwise work the earlier ones out again for every word.
    plain = materialize(materialize(forms).withColumn("template", _template("words"))).withColumn("first_names", F.lit(False))
    named = plain.where(F.col("version") == F.xxhash64("question", F.lit(0)))
    named = named.withColumn("version", F.xxhash64("question", F.lit(2))).withColumn("template", _first_names("words", "template")).withColumn("first_names", F.lit(True))
    windows = materialize(materialize(plain.unionByName(named)).withColumn("windows", _windows("template")))
    return windows.select("item", "version", "first_names", "words", "template", F.size(F.array_distinct("windows")).alias("total"), F.posexplode("windows").alias("place", "window"))


def _slots(words: str, template: str, place: str) -> str:
    """The words that the placeholders of one window stand for, in order, as (offset, value)."""
    return f"""filter(transform(slice({template}, {place} + 1, {WINDOW_WORDS}), (kind, k) ->
        if(startswith(kind, '<'), struct(k as k, lower(replace(get({words}, {place} + k), '{_MARK}', '')) as value), null)), x -> x is not null)"""


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, covered, consistent) for every benchmark item that a document holds.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text.
    Both figures are those of the item's best occurrence in the document.
    ``covered`` is the share of the item's windows that it has, 0.8 at least.
    ``consistent`` is the share of filled placeholders that keep to the item's
    most frequent counterpart, both ways, 0.8 at least; 1 where nothing was
    replaced. Null texts, texts without words and null ids match nothing.
    Repeated rows of either table count once.
    """
    documents = documents.select("doc_id", F.col("text").cast("string").alias("text")).where("doc_id is not null and text is not null")
    items = materialize(_item_windows(benchmark))
    wanted = items.select("window", "item", "version", "total").distinct()
    if items.count() <= MOST_SENT_WINDOWS:
        wanted = F.broadcast(wanted)

    read = documents.withColumn("words", _words(F.col("text"), True)).withColumn("template", _template("words"))
    read = read.withColumn("named", _first_names("words", "template"))
    seen = read.select("doc_id", F.explode(F.array_union(_windows("template"), _windows("named"))).alias("window"))
    hits = seen.join(wanted, "window").groupBy("doc_id", "item", "version", "total").agg(F.countDistinct("window").alias("found"))
    likely = hits.where(F.col("found") >= LEAST_COVERED * F.col("total")).select("doc_id", "item").distinct()

    return _consistent(documents, items, materialize(likely))


def _occurrences(read: DataFrame, items: DataFrame, likely: DataFrame) -> DataFrame:
    """Every matched window of the likely pairs, once for each occurrence that it may belong to.

    The windows of a copy all lie equally far from their places in the item. So
    an occurrence is what has one such offset. Words put in or left out shift
    the rest of a copy, so offsets up to a quarter of the item apart are also
    taken together, in two rows of bands that overlap by half. Last, the whole
    document counts as one, for items that are spread over it.
    """
    places = read.select("doc_id", F.xxhash64("text").alias("copy"), "first_names", "words", "template", F.posexplode(_windows("template")).alias("place", "window"))
    here = places.select("doc_id", "copy", "first_names", "window", F.col("place").alias("at"), F.expr(_slots("words", "template", "place")).alias("here"))
    there = items.select("item", "version", "first_names", "total", "window", "place", F.greatest(F.lit(2), F.size("template") / 2).cast("int").alias("width"), F.expr(_slots("words", "template", "place")).alias("there"))
    met = likely.join(here, "doc_id").join(there, ["item", "first_names", "window"])
    groups = F.expr(
        """array(struct(copy, 'offset' as kind, at - place as number),
            struct(copy, 'band' as kind, cast(floor((at - place) / width) as int) as number),
            struct(copy, 'next band' as kind, cast(floor((at - place) / width + 0.5) as int) as number),
            struct(0L as copy, 'document' as kind, 0 as number))"""
    )
    return met.select("doc_id", "item", "version", "total", F.explode(groups).alias("occurrence"), "window", "here", "there").distinct()


def _consistent(documents: DataFrame, items: DataFrame, likely: DataFrame) -> DataFrame:
    """Keep the (doc_id, item) pairs with an occurrence that is covered and has its placeholders filled by one value each."""
    read = documents.join(likely.select("doc_id").distinct(), "doc_id").distinct()
    read = read.withColumn("words", _words(F.col("text"), True)).withColumn("template", _template("words"))
    read = read.withColumn("first_names", F.lit(False)).unionByName(read.withColumn("template", _first_names("words", "template")).withColumn("first_names", F.lit(True)))
    met = materialize(_occurrences(read, items, likely))
    one = ["doc_id", "item", "version", "occurrence"]
    covered = met.groupBy(*one, "total").agg((F.countDistinct("window") / F.col("total")).alias("covered")).where(F.col("covered") >= LEAST_COVERED)
    pairs = met.select(*one, F.explode(F.arrays_zip("here", "there")).alias("slot"))
    counted = pairs.groupBy(*one, F.col("slot.there.value").alias("asked"), F.col("slot.here.value").alias("filled")).count()
    forward = counted.groupBy(*one, "asked").agg(F.max("count").alias("best"), F.sum("count").alias("all"))
    backward = counted.groupBy(*one, "filled").agg(F.max("count").alias("best"), F.sum("count").alias("all"))
    kept = forward.drop("asked").unionByName(backward.drop("filled"))
    shares = kept.groupBy(*one).agg((F.sum("best") / F.sum("all")).alias("consistent"))
    found = covered.join(shares, one, "left").fillna(1.0, ["consistent"]).where(F.col("consistent") >= LEAST_CONSISTENT)
    best = found.groupBy("doc_id", F.col("item").alias("item_id")).agg(F.max(F.struct("covered", "consistent")).alias("best"))
    return best.select("doc_id", "item_id", "best.covered", "best.consistent")


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item, with all their columns."""
    found = contaminated_documents(documents, benchmark).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(*documents.columns)
