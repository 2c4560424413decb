"""Ingest of raw CSV export lines into typed bronze rows.

Input is a frame of physical lines (``line_id, file_name, line_number,
line``) as they sit in the landing files ``landing/<table>/<file>.csv``.
Every line is handled on its own, entirely with Spark's regular-expression
and cast functions (no Python per row):

* line 1 of each file is a header and is skipped unread; empty lines are ignored;
* a line is split as comma-separated text with double-quote quoting (``""``
  inside quotes is one quote); text after a closing quote stays in the field,
  an unclosed quote runs to the end of the line, and a carriage return outside
  quotes ends the record (text after it makes the line unreadable);
* a line that cannot be read, or has the wrong number of fields, is rejected
  with reason ``arity``;
* fields bind to the declared columns by position; ``''`` and ``'None'`` are NULL;
* doubles accept a decimal number with optional sign, fraction, exponent and
  surrounding white space, or nan/inf/infinity in any case; integers are such
  a finite number truncated toward zero within 64 bits; timestamps are
  ``Y-M-D h:m:s`` or ``Y-M-D`` (four-digit year, other parts one or two digits);
* one failed cast rejects the whole row with reason ``cast``.

A field that is quoted, multi-line in the original file (a review text with a
line break) arrives as two physical lines; both fragments fail the field count
and are rejected, as each line is read alone; :mod:`bazaar.sources.records` joins them first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from bazaar.sources.schemas import TABLE_NAMES, bronze_schema

LINE_COLUMNS = ["line_id", "file_name", "line_number"]

# One CSV field: quoted (content with "" pairs, optional closing quote and
# trailing text), unquoted (no comma, no carriage return, not starting with
# a quote) or empty. Possessive quantifiers keep matching linear.
_QUOTED = '"[^"]*+(?:""[^"]*+)*+(?:"[^,\\r]*+)?'
_UNQUOTED = '[^,"\\r][^,\\r]*+'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED}|)"
# The line with a comma put in front, so that every field follows one comma.
_VALID_LINE = f"^(?:,{_FIELD})++\\r?\\z"
_EACH_FIELD = f",({_FIELD})"
_QUOTED_PARTS = '^"([^"]*+(?:""[^"]*+)*+)"?([^\\r]*)$'

# Accepted number text: decimal with optional sign, fraction and exponent, or
# nan / inf / infinity in any case, with optional surrounding white space.
_NUMBER = "^\\s*[+-]?(?:(?:\\d+\\.?\\d*|\\.\\d+)(?:[eE][+-]?\\d+)?|(?i:nan|inf|infinity))\\s*$"
_NAN = "^[+-]?(?i:nan)$"
_POS_INF = "^\\+?(?i:inf|infinity)$"
_NEG_INF = "^-(?i:inf|infinity)$"
# Date with optional time: four-digit year, other parts one or two digits.
_DATE_TIME = "^\\d{4}-\\d{1,2}-\\d{1,2} \\d{1,2}:\\d{1,2}:\\d{1,2}$"
_DATE_ONLY = "^\\d{4}-\\d{1,2}-\\d{1,2}$"
_YEAR_ZERO = "^0000-"

# Text that stands for a missing value.
NULL_SENTINELS = ["", "None"]


def landing_prefix(table: str) -> str:
    return f"landing/{table}/"


def table_lines(lines: DataFrame, table: str) -> DataFrame:
    """The data lines of one table: header lines and empty lines left out."""
    bronze_schema(table)  # unknown names fail before any read
    return lines.where(
        F.col("file_name").startswith(landing_prefix(table))
        & (F.col("line_number") > 1)
        & (F.col("line") != "")
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines of all tables, with ``table_name`` taken from the file name."""
    return lines.where((F.col("line_number") > 1) & (F.col("line") != "")).withColumn(
        "table_name", F.regexp_extract(F.col("file_name"), "^landing/([^/]+)/", 1)
    )


def split_fields(line: Column) -> Column:
    """The fields of a CSV line as an array, or NULL when the line is unreadable."""
    prefixed = F.concat(F.lit(","), line)
    raw = F.regexp_extract_all(prefixed, F.lit(_EACH_FIELD), 1)
    unquoted = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.concat(
                F.replace(F.regexp_extract(f, _QUOTED_PARTS, 1), F.lit('""'), F.lit('"')),
                F.regexp_extract(f, _QUOTED_PARTS, 2),
            ),
        ).otherwise(f),
    )
    return F.when(prefixed.rlike(_VALID_LINE), unquoted)


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, "^\\s+|\\s+$", "")


def parse_double(text: Column) -> Column:
    """Number text to double; NULL when the text is not an accepted number."""
    s = _strip(text)
    return (
        F.when(~text.rlike(_NUMBER), F.lit(None).cast("double"))
        .when(s.rlike(_NAN), F.lit(float("nan")))
        .when(s.rlike(_POS_INF), F.lit(float("inf")))
        .when(s.rlike(_NEG_INF), F.lit(float("-inf")))
        .otherwise(s.try_cast("double"))
    )


def parse_long(text: Column) -> Column:
    """Number text truncated toward zero; NULL for non-finite or out-of-range values."""
    return _whole(parse_double(text))


def _whole(d: Column) -> Column:
    # Casting saturates at 2^63 - 1, so the range is tested on the double.
    return F.when((d >= F.lit(-(2.0**63))) & (d < F.lit(2.0**63)), d.try_cast("long"))


def parse_timestamp(text: Column) -> Column:
    """``Y-M-D h:m:s`` or ``Y-M-D`` to a timestamp; NULL for anything else or invalid dates."""
    return (
        F.when(text.rlike(_YEAR_ZERO), F.lit(None).cast("timestamp"))
        .when(text.rlike(_DATE_TIME), F.try_to_timestamp(text, F.lit("yyyy-M-d H:m:s")))
        .when(text.rlike(_DATE_ONLY), F.try_to_timestamp(text, F.lit("yyyy-M-d")))
        .cast("timestamp")
    )


def _typed(raw: Column, dtype) -> Column:
    if isinstance(dtype, StringType):
        return raw
    if isinstance(dtype, DoubleType):
        return parse_double(raw)
    if isinstance(dtype, LongType):
        return parse_long(raw)
    if isinstance(dtype, TimestampType):
        return parse_timestamp(raw)
    raise TypeError(f"unsupported column type {dtype}")


def parse_table_lines(lines: DataFrame, table: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Parse the data lines of ``table`` into typed columns and a ``reason``.

    ``reason`` is NULL for a kept row, ``arity`` for an unreadable line or a
    wrong field count, ``cast`` for a failed cast. The output carries the line
    columns, those named in ``carry``, ``line`` itself, the typed columns and ``reason``.
    """
    schema = bronze_schema(table)
    n = len(schema.fields)
    rows = table_lines(lines, table).select(*LINE_COLUMNS, *carry, "line", split_fields(F.col("line")).alias("_fields"))
    arity_ok = F.coalesce(F.size("_fields") == F.lit(n), F.lit(False))
    raws, typed, failures = [], [], []
    for i, field in enumerate(schema.fields):
        raw = F.get(F.col("_fields"), i)
        raw = F.when(~raw.isin(*NULL_SENTINELS), raw)
        value = _typed(raw, field.dataType)
        typed.append(F.when(arity_ok, value).cast(field.dataType).alias(field.name))
        if not isinstance(field.dataType, StringType):
            failures.append(raw.isNotNull() & value.isNull())
    cast_failed = F.lit(False)
    for f in failures:
        cast_failed = cast_failed | F.coalesce(f, F.lit(False))
    reason = F.when(~arity_ok, F.lit("arity")).when(cast_failed, F.lit("cast"))
    # Exploded for the same purpose as in :func:`parse_lines`.
    return rows.select(*LINE_COLUMNS, *carry, "line", *typed, F.explode(F.array(reason)).alias("reason"))


def ingest_table(lines: DataFrame, table: str) -> DataFrame:
    """Typed rows of one table: line columns plus the declared columns, kept lines only."""
    parsed = parse_table_lines(lines, table)
    columns = [f.name for f in bronze_schema(table).fields]
    return parsed.where(F.col("reason").isNull()).select(*LINE_COLUMNS, *columns)


def rejected_lines(lines: DataFrame, table: str) -> DataFrame:
    """The lines of one table that ingest drops, with the reason and raw text."""
    parsed = parse_table_lines(lines, table)
    return parsed.where(F.col("reason").isNotNull()).select(
        *LINE_COLUMNS,
        F.lit(table).alias("table_name"),
        "reason",
        F.col("line").alias("record"),
    )


def parse_lines(lines: DataFrame, tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Parse the data lines of many tables in one pass over ``lines``.

    The output has the line columns, ``table_name``, ``line``, ``reason`` as in :func:`parse_table_lines`, and the
    value of each field by position, in ``text_<i>``, ``number_<i>`` or ``time_<i>`` as its table
    declares it; :func:`typed_rows` gives a table's own columns.
    """
    schemas = {t: bronze_schema(t) for t in tables}
    table = F.col("table_name")
    rows = data_lines(lines).where(table.isin(*tables)).select(
        *LINE_COLUMNS, "table_name", "line", split_fields(F.col("line")).alias("_fields")
    )
    width = F.coalesce(*(F.when(table == t, F.lit(len(schema.fields))) for t, schema in schemas.items()))
    rows = rows.withColumn("_fits", F.coalesce(F.size("_fields") == width, F.lit(False)))
    positions = range(max(len(schema.fields) for schema in schemas.values()))
    given = [F.get(F.col("_fields"), i) for i in positions]
    raw = [F.when(F.col("_fits") & ~value.isin(*NULL_SENTINELS), value).alias(f"_{i}") for i, value in enumerate(given)]
    rows = rows.select(*LINE_COLUMNS, "table_name", "line", "_fits", *raw)

    values, failed = [], F.lit(False)
    for i in positions:
        text = F.col(f"_{i}")

        def declared(*types) -> list[str]:
            return [t for t, schema in schemas.items() if i < len(schema.fields) and isinstance(schema.fields[i].dataType, types)]

        if texts := declared(StringType):
            values.append(F.when(table.isin(*texts), text).alias(f"text_{i}"))
        if numbers := declared(DoubleType, LongType):
            values.append(F.when(table.isin(*numbers), parse_double(text)).alias(f"number_{i}"))
            failed = failed | (table.isin(*numbers) & text.isNotNull() & F.col(f"number_{i}").isNull())
        if whole := declared(LongType):
            failed = failed | (table.isin(*whole) & text.isNotNull() & _whole(F.col(f"number_{i}")).isNull())
        if times := declared(TimestampType):
            values.append(F.when(table.isin(*times), parse_timestamp(text)).alias(f"time_{i}"))
            failed = failed | (table.isin(*times) & text.isNotNull() & F.col(f"time_{i}").isNull())
    reason = F.when(~F.col("_fits"), F.lit("arity")).when(failed, F.lit("cast"))
    parsed = rows.select("*", *values)
    kept = [c for c in parsed.columns if not c.startswith("_")]
    # Exploding a single reason keeps filters on it above the parsing. Pushed below, they would repeat
    # the whole parsing of a line for every mention of a field.
    return parsed.select(*kept, F.explode(F.array(reason)).alias("reason"))


def typed_rows(parsed: DataFrame, table: str) -> DataFrame:
    """The declared columns of ``table`` from its kept rows in the output of :func:`parse_lines`."""
    columns = []
    for i, field in enumerate(bronze_schema(table).fields):
        if isinstance(field.dataType, LongType):
            value = _whole(F.col(f"number_{i}"))
        else:
            value = F.col({StringType: "text", DoubleType: "number", TimestampType: "time"}[type(field.dataType)] + f"_{i}")
        columns.append(value.alias(field.name))
    return parsed.where((F.col("table_name") == table) & F.col("reason").isNull()).select(*columns)


def rejected_rows(lines: DataFrame, tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Rejected lines of every table, found in one pass."""
    rejected = parse_lines(lines, tables).where(F.col("reason").isNotNull())
    return rejected.select(*LINE_COLUMNS, "table_name", "reason", F.col("line").alias("record"))


def export_lines(spark, path: str, table: str) -> DataFrame:
    """The lines of export files as a landing table without ids, the first line of every file left out.

    ``path`` is a file, a folder or a pattern. The CSV reader only finds the first lines: with a separator and a
    quote that no text has, it leaves every other line whole for the rules of this module.
    """
    plain = {"header": True, "sep": "\u0001", "quote": "\u0000", "escape": "\u0000", "lineSep": "\n", "recursiveFileLookup": True}
    lines = spark.read.schema("line string").options(**plain).csv(path)
    return lines.select(F.lit(None).cast("long").alias("line_id"), F.lit(landing_prefix(table)).alias("file_name"), F.lit(2).cast("long").alias("line_number"), "line")


def read_csv_exports(spark, path: str, table: str) -> tuple[DataFrame, DataFrame]:
    """Read export files of ``table`` under ``path`` with Spark's CSV reader.

    For exports that sit in a folder as files rather than as a table of
    lines. Every field is read as text with the declared column names, the
    header line of each file is skipped, ``""`` inside quotes is one quote,
    and records stay on one physical line (a quoted line break splits the
    record, and both parts are rejected). Column pruning is turned off so
    the field count is checked no matter which columns a query uses. The
    typed rows then go through the same casts as :func:`parse_table_lines`.

    Returns ``(kept, rejected)``; rejects carry ``file_name``, ``reason`` and
    ``record``.
    """
    from pyspark.sql.types import StructField, StructType

    schema = bronze_schema(table)
    text_schema = StructType(
        [StructField(f.name, StringType(), True) for f in schema.fields]
        + [StructField("_corrupt_record", StringType(), True)]
    )
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", False)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("columnPruning", False)
        .csv(path)
        .withColumn("file_name", F.col("_metadata.file_path"))
    )
    raws, typed, failures = [], [], []
    for field in schema.fields:
        text = F.col(field.name)
        text = F.when(~text.isin(*NULL_SENTINELS), text)
        value = _typed(text, field.dataType)
        typed.append(value.cast(field.dataType).alias(field.name))
        if not isinstance(field.dataType, StringType):
            failures.append(F.coalesce(text.isNotNull() & value.isNull(), F.lit(False)))
    cast_failed = F.lit(False)
    for f in failures:
        cast_failed = cast_failed | f
    record = F.coalesce(
        F.col("_corrupt_record"), F.concat_ws(",", *[F.coalesce(F.col(f.name), F.lit("")) for f in schema.fields])
    )
    # The arity test also reads the data columns (through ``record``): Spark
    # refuses a scan of raw CSV that needs only the corrupt-record column.
    malformed = F.col("_corrupt_record").isNotNull() & (F.length(record) >= 0)
    reason = F.when(malformed, F.lit("arity")).when(cast_failed, F.lit("cast"))
    parsed = raw.select("file_name", *typed, reason.alias("reason"), record.alias("record"))
    columns = [f.name for f in schema.fields]
    kept = parsed.where(F.col("reason").isNull()).select(*columns)
    rejected = parsed.where(F.col("reason").isNotNull()).select(
        "file_name", F.lit(table).alias("table_name"), "reason", "record"
    )
    return kept, rejected
