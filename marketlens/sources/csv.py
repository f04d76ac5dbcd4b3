"""Reading headered CSV exports.

Exports are RFC 4180 files: fields holding a comma, quote or line break are
quoted and quotes are doubled.  A field may span lines, so files are read with
``multiLine``, one task per file.  A large table is best exported as a folder of
several headered part files: they are read in parallel, and line breaks inside
fields stay intact.  A single large file known to hold none can be split by Spark
with ``multi_line=False``.
Records with too many or too few fields fail the read.

Every field is read as text first, missing-value tokens are turned into NULL,
and only then are column types chosen, so a column of numbers with a few
``NA`` stays numeric.  Types are the narrowest of integer, floating point,
boolean and text that holds every non-NULL value; timestamps stay text unless a
schema declares them.  Declared types are applied by column name.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

# Field values read as missing: the empty field and the 19 tokens pandas 2.3
# treats as NA by default.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Text forms of booleans and numbers accepted during inference.
TRUE_VALUES = ("True", "TRUE", "true")
FALSE_VALUES = ("False", "FALSE", "false")
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
FLOAT_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$|^\s*[+-]?(?i:inf|infinity)\s*$"


def line_separator(spark: SparkSession, path: str) -> str | None:
    """``"\\r\\n"`` when the file's header line ends with CR LF, else None (auto-detect).

    With CR LF records Spark's parser would otherwise turn a CR LF inside a
    quoted field into LF; naming the separator keeps field text unchanged.  Only
    the first line of the first file is read.
    """
    first = spark.read.text(path, lineSep="\n").limit(1).collect()
    if first and first[0].value is not None and first[0].value.endswith("\r"):
        return "\r\n"
    return None


def read_csv_text(
    spark: SparkSession, path: str, multi_line: bool = True, line_sep: str | None = None
) -> DataFrame:
    """Every column as text, missing-value tokens already NULL."""
    options = {
        "header": "true",
        "multiLine": str(multi_line).lower(),
        "quote": '"',
        "escape": '"',
        "mode": "FAILFAST",
        "inferSchema": "false",
        "encoding": "UTF-8",
    }
    if line_sep:
        options["lineSep"] = line_sep
    raw = spark.read.options(**options).csv(path)
    return raw.select(*[null_tokens(F.col(f"`{c}`")).alias(c) for c in raw.columns])


def null_tokens(c: Column) -> Column:
    """NULL where the text is a missing-value token, else the text."""
    return F.when(~c.isin(list(NA_TOKENS)), c)


def _fits(c: Column, kind: str) -> Column:
    if kind == "long":
        return c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull()
    if kind == "double":
        return c.rlike(FLOAT_PATTERN) & c.try_cast("double").isNotNull()
    return c.isin(list(TRUE_VALUES + FALSE_VALUES))


def infer_types(text: DataFrame) -> dict[str, str]:
    """Choose each column's type with one aggregate pass over the text columns."""
    aggs = []
    for i, name in enumerate(text.columns):
        c = F.col(f"`{name}`")
        aggs.append(F.count(c).alias(f"n{i}"))
        for kind in ("long", "double", "bool"):
            aggs.append(F.bool_and(c.isNull() | _fits(c, kind)).alias(f"{kind}{i}"))
    if not aggs:
        return {}
    row = text.agg(*aggs).first()
    types = {}
    for i, name in enumerate(text.columns):
        if not row[f"n{i}"]:
            types[name] = "string"
        elif row[f"long{i}"]:
            types[name] = "bigint"
        elif row[f"double{i}"]:
            types[name] = "double"
        elif row[f"bool{i}"]:
            types[name] = "boolean"
        else:
            types[name] = "string"
    return types


def typed_column(name: str, type_name: str) -> Column:
    """A text column converted to the named type (booleans from their text forms)."""
    c = F.col(f"`{name}`")
    if type_name == "boolean":
        return F.when(c.isin(list(TRUE_VALUES)), F.lit(True)).when(c.isNotNull(), F.lit(False)).alias(name)
    if type_name == "bigint":
        return F.trim(c).cast(LongType()).alias(name)
    if type_name == "double":
        return F.trim(c).cast(DoubleType()).alias(name)
    if type_name == "string":
        return c.cast(StringType()).alias(name)
    return c.cast(type_name).alias(name)


def _misfit(name: str, type_name: str) -> Column:
    c = F.col(f"`{name}`")
    if type_name == "string":
        return F.lit(False)
    if type_name == "boolean":
        return c.isNotNull() & ~c.isin(list(TRUE_VALUES + FALSE_VALUES))
    return c.isNotNull() & c.try_cast(type_name).isNull()


def check_casts(text: DataFrame, types: dict[str, str]) -> None:
    """Raise ValueError naming the columns holding values that do not fit their type."""
    names = [n for n, t in types.items() if t != "string"]
    if not names:
        return
    row = text.agg(*[F.count_if(_misfit(n, types[n])) for n in names]).first()
    bad = [f"{n} ({row[i]} values)" for i, n in enumerate(names) if row[i]]
    if bad:
        raise ValueError("values do not fit the column types: " + ", ".join(bad))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = True,
    line_sep: str | None = "detect",
) -> DataFrame:
    """Read a headered CSV export: NULL for missing tokens, types inferred or declared.

    ``schema`` may list only some columns; they are cast by name and checked
    (a value that does not fit raises ValueError).  The others are inferred.
    Inference and the check each cost one pass over the file.
    """
    if line_sep == "detect":
        line_sep = line_separator(spark, path)
    text = read_csv_text(spark, path, multi_line, line_sep)
    declared = {f.name: f.dataType.simpleString() for f in (schema.fields if schema else [])}
    missing = [n for n in declared if n not in text.columns]
    if missing:
        raise ValueError(f"declared columns absent from {path}: {', '.join(missing)}")
    undeclared = text.select(*[f"`{c}`" for c in text.columns if c not in declared])
    types = infer_types(undeclared)
    types.update(declared)
    if declared:
        check_casts(text, declared)
    return text.select(*[typed_column(c, types[c]) for c in text.columns])


def read_csv_files(
    spark: SparkSession,
    paths: dict[str, str],
    schemas: dict[str, StructType] | None = None,
    multi_line: bool = True,
    parallel: int = 4,
) -> dict[str, DataFrame]:
    """Read several exports (name → path) with :func:`read_csv`, inferring types concurrently.

    A file read with ``multi_line`` is a single task, so the inference passes of
    up to ``parallel`` files run as concurrent Spark jobs.  Returns after every
    file has been parsed; a malformed file raises.
    """
    schemas = schemas or {}
    names = list(paths)

    def parse(name: str) -> DataFrame:
        return read_csv(spark, paths[name], schema=schemas.get(name), multi_line=multi_line)

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(names)))) as pool:
        return dict(zip(names, pool.map(parse, names)))
