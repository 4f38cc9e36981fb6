"""Ingestion of the shop's four CSV exports: orders, order items, customers and reviews."""

from __future__ import annotations

import csv
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    btrim,
    col,
    concat_ws,
    count_if,
    isnan,
    lit,
    regexp_count,
    regexp_replace,
    trim,
    when,
)

from funnelcast.errors import InvalidInput
from funnelcast.functions.times import parse_export_timestamp
from funnelcast.functions.values import empty_to_null, nan_to_null
from funnelcast.operators.projection import union_by_name
from funnelcast.schemas import DOUBLE, INT, ORDER_TABLES, SCHEMAS, STRING, struct_of
from funnelcast.session import run_in_parallel
from funnelcast.sources import files
from funnelcast.sources.scratch import checkpoint

log = logging.getLogger(__name__)

# RFC 4180: quotes are escaped by doubling, backslashes are literal and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark needs a nullValue sentinel to distinguish an unquoted empty field (null) from a quoted one (empty string).
_NULL_MARKER = f"null-{uuid4().hex}"
_UNCLOSED_QUOTE_PATTERN = (
    r'^(?:(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?,)*+"(?:[^"]++|"")*+\z'
)
_RECORD = "_unparsed_record"
_MALFORMED = "_malformed"
_RUNS_ON = "_runs_on"


class ParsedExport(NamedTuple):
    """Parsed rows and the number of malformed records (wrong field count or unparseable number)."""

    rows: DataFrame
    n_malformed: int


@dataclass(frozen=True)
class Exports:
    """CSV exports stored as ``<table>.csv`` in ``folder``, or as the file or folder given in ``file_names``.

    Values may span lines, so each file is read by a single task. List tables without multiline values in
    ``single_line`` to split their files across tasks. The read fails if such a table does contain one.
    """

    folder: str
    file_names: Mapping[str, str] = field(default_factory=dict)
    single_line: Sequence[str] = ()

    def __post_init__(self) -> None:
        if unknown := sorted(
            {*self.file_names, *self.single_line}.difference(ORDER_TABLES)
        ):
            raise InvalidInput(
                f"Unknown exports: {', '.join(unknown)}; choose from {', '.join(ORDER_TABLES)}"
            )

    @property
    def paths(self) -> dict[str, str]:
        return {
            table: files.join(self.folder, self.file_names.get(table, f"{table}.csv"))
            for table in ORDER_TABLES
        }

    def read(
        self, spark: SparkSession, *, strict: bool = False
    ) -> dict[str, ParsedExport]:
        """Parse and checkpoint the four tables, leaving timestamps as strings. Missing files raise an error listing all.

        Malformed records are kept with nulls for unparseable fields, or raise if ``strict`` is set. An unclosed quote
        always raises, because the record boundaries after it cannot be determined.
        """
        files.validate_paths_exist(spark, "CSV export", *self.paths.values())
        readers = (
            partial(_parse_csv, spark, table, path, table in self.single_line)
            for table, path in self.paths.items()
        )
        parsed_dfs = dict(zip(self.paths, run_in_parallel(spark, *readers)))
        counts = _count_malformed(parsed_dfs, self.paths)
        if summary := ", ".join(
            f"{count} in {self.paths[table]}"
            for table, count in counts.items()
            if count
        ):
            if strict:
                raise InvalidInput(f"Malformed CSV records: {summary}")
            log.warning("Malformed CSV records, read with nulls: %s", summary)
        return {
            table: ParsedExport(df.drop(_MALFORMED, _RUNS_ON), counts[table])
            for table, df in parsed_dfs.items()
        }


def _read_as_text(spark: SparkSession, path: str, single_line: bool) -> DataFrame:
    """Read all fields as strings, keeping the raw record in ``_RECORD`` if its field count is wrong."""
    options = {
        **CSV_OPTIONS,
        "nullValue": _NULL_MARKER,
        "unescapedQuoteHandling": "RAISE_ERROR",
        # The default is NUL, which would strip NUL characters from quoted values.
        "charToEscapeQuoteEscaping": '"',
    }
    if not single_line:
        # Spark's CRLF auto-detection also converts CRLF to LF inside values, so split records on LF and strip the
        # trailing CR from the last field. Caveat: a quoted last field whose value ends in CR loses that CR.
        options |= {"multiLine": True, "lineSep": "\n"}
    (header,) = spark.read.text(path, lineSep="\n").filter(
        ~col("value").isin("", "\r")
    ).first() or [""]
    if not header or "\r" in header[:-1]:
        raise InvalidInput(
            f"{path} must begin with a header line that ends in LF or CRLF"
        )
    (columns,), has_trailing_cr = (
        csv.reader([header]),
        header.endswith("\r") and not single_line,
    )
    if has_trailing_cr and not header.endswith('"\r'):
        columns[-1] += "\r"
    schema = struct_of(**dict.fromkeys([*columns, _RECORD], STRING))
    df = spark.read.csv(
        path,
        schema=schema,
        enforceSchema=False,
        columnNameOfCorruptRecord=_RECORD,
        **options,
    )
    if not has_trailing_cr:
        return df
    last_col = col(f"`{columns[-1]}`")
    return (
        df.filter(~btrim(_RECORD, lit("\r\n")).eqNullSafe(""))
        .withColumn(
            columns[-1], when(last_col != "\r", regexp_replace(last_col, r"\r\z", ""))
        )
        .withColumnRenamed(columns[-1], columns[-1].removesuffix("\r"))
    )


def _cast_and_flag_malformed(df: DataFrame, table: str) -> DataFrame:
    """Cast columns to their declared types and flag malformed records in ``_MALFORMED``."""
    casts = {}
    is_malformed = col(_RECORD).isNotNull()
    for column in (
        column
        for column in SCHEMAS[table]
        if column.name in df.columns and column.dataType != STRING
    ):
        value = col(column.name).try_cast(DOUBLE)
        # Many tools export integers as floats (e.g. 4.0) when the column contains nulls.
        casts[column.name] = (
            value
            if column.dataType == DOUBLE
            else when(value % 1 == 0, value.try_cast(INT))
        )
        is_malformed |= (
            casts[column.name].isNull() & (trim(column.name) != "") & ~isnan(value)
        )
    return df.withColumns({**casts, _MALFORMED: is_malformed})


def _has_unclosed_quote(spark: SparkSession, path: str) -> bool:
    """Return whether any file has an odd number of quotes, ignoring isolated mid-field quotes such as inch marks."""
    quote_count = F.sum(regexp_count("value", lit('(?<![^,"])"|"(?![^,"])'))).alias(
        "quotes"
    )
    return (
        not spark.read.text(path)
        .groupBy("_metadata.file_path")
        .agg(quote_count)
        .filter("quotes % 2 = 1")
        .isEmpty()
    )


def _unclosed_quote_error(path: str, detail: str = "") -> InvalidInput:
    return InvalidInput(f"{path} has a quote that is not closed{detail}")


def _parse_csv(
    spark: SparkSession, table: str, path: str, single_line: bool
) -> DataFrame:
    """Parse an export, matching columns by header name. Declared columns are cast; the rest remain strings."""
    if (
        single_line
        and not spark.read.text(path)
        .filter(col("value").rlike(_UNCLOSED_QUOTE_PATTERN))
        .isEmpty()
    ):
        raise _unclosed_quote_error(path, " on its line")
    raw_df = _read_as_text(spark, path, single_line)
    # A quote left open until EOF produces either a multiline record with too few fields or a multiline last field.
    tail_text = concat_ws("", *(col(f"`{name}`") for name in raw_df.columns[-2:]))
    try:
        return checkpoint(
            _cast_and_flag_malformed(
                raw_df.withColumn(_RUNS_ON, tail_text.contains("\n")), table
            ).drop(_RECORD)
        )
    except (Py4JJavaError, PySparkException) as error:
        if "Unescaped quote character" in str(error):
            raise _unclosed_quote_error(path) from error
        raise


def _count_malformed(
    parsed_dfs: Mapping[str, DataFrame], paths: Mapping[str, str]
) -> dict[str, int]:
    """Count malformed records per table. Raise if a quoted field is still open at the end of a file."""
    flags_df = union_by_name(
        df.select(lit(table).alias("table"), _MALFORMED, _RUNS_ON)
        for table, df in parsed_dfs.items()
    )
    counts = dict.fromkeys(parsed_dfs, 0)
    for table, count, has_multiline_tail in (
        flags_df.groupBy("table").agg(count_if(_MALFORMED), bool_or(_RUNS_ON)).collect()
    ):
        if has_multiline_tail and _has_unclosed_quote(
            flags_df.sparkSession, paths[table]
        ):
            raise _unclosed_quote_error(paths[table])
        counts[table] = count
    return counts


def replace_empty_with_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in all string columns."""
    return df.withColumns(
        {
            c.name: empty_to_null(col(f"`{c.name}`"))
            for c in df.schema
            if c.dataType == STRING
        }
    )


def normalize_raw_types(df: DataFrame) -> DataFrame:
    """Parse ``*timestamp*`` and ``*_date`` string columns as UTC timestamps (null if invalid); convert NaN to null."""
    conversions = {}
    for column in df.schema:
        if column.dataType == STRING and (
            "timestamp" in column.name or column.name.endswith("_date")
        ):
            conversions[column.name] = parse_export_timestamp(column.name)
        elif column.dataType == DOUBLE:
            conversions[column.name] = nan_to_null(column.name)
    return df.withColumns(conversions)
