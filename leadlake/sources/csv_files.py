"""CSV readers for landing directories, and CSV export.

All readers expect one header line per file and one record per line, so Spark can split a large
file across tasks.

* *quoted*: all fields are strings; missing fields are null and extra fields are dropped.
* *delimited*: the same, but quotes are treated as literal characters.
* *strict*: typed fields; lines with an invalid field count, timestamp, date or number are dropped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    from_csv,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_csv,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from leadlake.feeds import Feed
from leadlake.functions.frames import evaluate_once, union_by_name
from leadlake.functions.parsing import matches, parse
from leadlake.functions.schemas import to_schema
from leadlake.session import working_copy
from leadlake.sources.files import FileSystem

# Fields may be enclosed in double quotes, and embedded quotes are escaped by doubling them.
QUOTE_OPTIONS = {"quote": '"', "escape": '"'}
LANDING_OPTIONS = {"header": "true", "pathGlobFilter": "*.csv"}
QUOTED_CSV_OPTIONS = {**LANDING_OPTIONS, **QUOTE_OPTIONS}
DELIMITED_OPTIONS = {**LANDING_OPTIONS, "quote": ""}
# Spark's CSV source skips whitespace-only lines in single-line mode. A catalog table cannot union
# them back in, so it uses multiLine mode to parse each file as a whole.
MULTILINE_OPTIONS = {"multiLine": "true"}
LINES_PER_EXPORT_BLOCK = 10_000

PARSE_ERROR_BY_TYPE = {
    "timestamp": "bad_time",
    "date": "bad_time",
    "double": "bad_number",
}


def text_schema(feed: Feed) -> str:
    """Return the feed's schema with every field typed as a string."""
    return to_schema(dict.fromkeys(feed.fields, "string"))


def read_quoted(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read all non-empty lines as string columns, splitting on unquoted commas."""
    return _read_permissive(spark, folder, feed, QUOTED_CSV_OPTIONS)


def read_delimited(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read all non-empty lines as string columns, splitting on every comma."""
    return _read_permissive(spark, folder, feed, DELIMITED_OPTIONS)


def read_strict(
    reader: DataFrameReader | DataStreamReader, folder: str, feed: Feed
) -> DataFrame:
    """Read well-formed records with the feed's schema, using a batch or streaming reader."""
    # With column pruning, the parser would miss an incorrect field count whenever a query
    # does not need every field, such as a plain count.
    options = {**QUOTED_CSV_OPTIONS, "mode": "DROPMALFORMED", "columnPruning": "false"}
    raw_df = reader.schema(text_schema(feed)).options(**options).csv(folder)
    parsed_df = _cast_fields(raw_df.select(struct(*feed.fields).alias("texts")), feed)
    return parsed_df.filter(col("fault").isNull()).select("record.*")


def validate_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Validate the ``line`` column using the same rules as :func:`read_strict`.

    Adds ``record``, a struct of the typed fields, and ``fault``: null for a valid line, otherwise
    the first applicable error of ``field_count``, ``bad_time`` and ``bad_number``.
    """
    schema = f"{text_schema(feed)}, unsplit string"
    fields = from_csv(
        "line", schema, {**QUOTE_OPTIONS, "columnNameOfCorruptRecord": "unsplit"}
    )
    parsed_df = _cast_fields(
        lines_df.select("*", evaluate_once(fields).alias("texts")), feed
    )
    has_bad_field_count = col("texts.unsplit").isNotNull() | ~col("line").contains(",")
    parse_error = when(has_bad_field_count, "field_count").otherwise(col("fault"))
    return parsed_df.withColumn("fault", parse_error).drop("texts")


def export(
    df: DataFrame,
    folder: str,
    order_by: Sequence[str],
    single_file: bool = True,
    null_text: str = "",
) -> None:
    """Overwrite a directory with the rows as sorted, headerless CSV.

    Nulls sort first, whitespace is preserved, and empty strings are written as ``""`` to
    distinguish them from nulls.

    Rows are range-partitioned, then sorted and formatted in parallel. A single file must be written
    by one task, but that task only concatenates preformatted blocks of lines. ``single_file=False``
    writes the range partitions directly, as part files ordered by name.
    """
    trim_options = {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    csv_options = {**QUOTE_OPTIONS, **trim_options, "nullValue": null_text}
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    if not single_file:
        sorted_df.write.mode("overwrite").options(**csv_options).csv(folder)
        return
    with working_copy(text_blocks(sorted_df, csv_options)) as blocks_df:
        output_df = blocks_df.coalesce(1).sortWithinPartitions("block").select("text")
        output_df.write.mode("overwrite").options(maxRecordsPerFile=0).text(folder)
    fs = FileSystem(df.sparkSession, folder)
    for name in fs.names(folder):
        fs.rename(f"{folder}/{name}", f"{folder}/{name.removesuffix('.txt')}.csv")


def text_blocks(in_ranges: DataFrame, style: Mapping[str, str]) -> DataFrame:
    """Format sorted, range-partitioned rows as chunks of CSV ``text`` numbered by ``block``."""
    line = to_csv(struct("*"), style).alias("line")
    lines_df = in_ranges.select(monotonically_increasing_id().alias("place"), line)
    blocks = lines_df.groupBy(expr(f"place DIV {LINES_PER_EXPORT_BLOCK} AS block"))
    sorted_lines = sort_array(collect_list(struct("place", "line")))
    return blocks.agg(array_join(sorted_lines["line"], "\n").alias("text"))


def _read_permissive(
    spark: SparkSession, folder: str, feed: Feed, options: Mapping[str, str]
) -> DataFrame:
    """Read CSV in permissive mode, adding back the whitespace-only lines that Spark skips."""
    lines_df = spark.read.text(folder, pathGlobFilter=options["pathGlobFilter"])
    blank_df = lines_df.filter(matches(col("value"), r"[\x00-\x20]+")).toDF(
        feed.fields[0]
    )
    return union_by_name(
        [spark.read.schema(text_schema(feed)).options(**options).csv(folder), blank_df]
    )


def _cast_fields(df: DataFrame, feed: Feed) -> DataFrame:
    """Parse the ``texts`` struct into a typed ``record``, with the first error in ``fault``."""
    raw, record = col("texts"), col("record")
    typed = struct(
        *[parse(raw[name], dtype).alias(name) for name, dtype in feed.types.items()]
    )
    parse_errors = [
        when(raw[name].isNotNull() & record[name].isNull(), PARSE_ERROR_BY_TYPE[dtype])
        for name, dtype in feed.types.items()
        if dtype in PARSE_ERROR_BY_TYPE
    ]
    parsed_df = df.select("*", evaluate_once(typed).alias("record"))
    return parsed_df.withColumn("fault", coalesce(*parse_errors))
