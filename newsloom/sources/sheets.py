"""Read and write CSV files whose cells contain HTML, quotes and line breaks.

Dialect: UTF-8, header row, comma delimiter, optional double quoting with embedded quotes doubled, no backslash
escaping, and LF or CRLF record terminators. Empty cells are null; 'NA' is a literal string.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    get,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StructType

from newsloom import files
from newsloom.operators.columns import with_expensive_column
from newsloom.operators.ordering import with_running_totals

ARTICLE_CSV_SCHEMA = "title string, content string, target string"
MAX_WHOLE_FILE_BYTES = 16 << 20

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_RECORD_PATTERN = r'(?:"[^"]*+"?|[^"\r\n]++|\r(?!\n|\z))++'
_CELL_PATTERN = r'((?:"[^"]*+"|[^,"]++|")*+),'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_RECORDS_PER_FILE = 100_000


def write_export(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` to a new directory of CSV files, each small enough for a single task to read back."""
    df.write.options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(output_dir)


def read_export(
    spark: SparkSession, input_dir: str, schema: StructType | str
) -> DataFrame:
    """Read the output of :func:`write_export`. A mismatched header or a malformed record fails the job."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(schema).csv(files.escape_glob(input_dir))


def scan_csv_files(
    spark: SparkSession,
    input_dir: str,
    schema: str = ARTICLE_CSV_SCHEMA,
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Parse and validate every record of the externally produced CSV files in ``input_dir``.

    Returns ``file``, ``record_no`` (1-based per file), the raw ``record``, the columns of ``schema``
    and a rejection ``reason``, which is null for valid records. Missing trailing fields are null.

    Records are parsed from raw text because Spark's CSV reader cannot number records, rewrites line
    endings inside cells, and reads a multiline file in a single task regardless of its size.
    """
    fields = StructType.fromDDL(schema).fields
    column_names = [field.name for field in fields]
    escaped_path = files.escape_glob(input_dir)
    is_small = col("_metadata.file_size") <= max_whole_file_bytes
    records_df = _split_files_into_records(
        spark.read.text(escaped_path, wholetext=True).filter(is_small), column_names
    )
    if files.usage(spark, input_dir).n_bytes > max_whole_file_bytes:
        records_df = records_df.unionByName(
            _group_lines_into_records(
                spark.read.text(escaped_path, lineSep="\n").filter(~is_small),
                column_names,
            )
        )

    cells = transform(
        regexp_extract_all(concat("record", lit(",")), lit(_CELL_PATTERN), 1),
        _parse_cell,
    )
    raw_values = [get("_cells", position) for position in range(len(fields))]
    values = [raw.try_cast(field.dataType) for raw, field in zip(raw_values, fields)]
    cast_failures = array(
        *[raw.isNotNull() & value.isNull() for raw, value in zip(raw_values, values)]
    )
    reason = (
        when(~col("has_header"), "unexpected header")
        .when(array_size("_cells") > len(fields), "too many fields")
        .when(array_contains(cast_failures, True), "value of the wrong type")
    )
    return with_expensive_column(records_df, "_cells", cells).select(
        "file",
        "record_no",
        "record",
        *map(Column.alias, values, column_names),
        reason.alias("reason"),
    )


def _parse_cell(cell: Column) -> Column:
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    is_quoted = cell.startswith('"') & cell.endswith('"')
    return when(cell.isin("", '""'), None).when(is_quoted, unquoted).otherwise(cell)


def _starts_with_header(text: Column, column_names: Sequence[str]) -> Column:
    header_pattern = ",".join(
        f'(?:{re.escape(name)}|"{re.escape(name)}")' for name in column_names
    )
    return text.rlike(rf"\A{_BYTE_ORDER_MARK}?{header_pattern}\r?(?:\n|\z)")


def _drop_header(records_df: DataFrame) -> DataFrame:
    """Drop the header and convert the 1-based ``place`` to ``record_no``. A mismatched header is kept for rejection."""
    record_no = col("place").cast("bigint") - col("has_header").cast("int")
    return records_df.select(
        "file", record_no.alias("record_no"), "record", "has_header"
    ).filter("record_no > 0")


def _split_files_into_records(
    files_df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Split small files into records without a shuffle."""
    text = col("value")
    body = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    contents_df = files_df.select(
        col("_metadata.file_path").alias("file"),
        _starts_with_header(text, column_names).alias("has_header"),
        body.alias("body"),
    )
    records = posexplode(regexp_extract_all("body", lit(_RECORD_PATTERN), 0)).alias(
        "position", "record"
    )
    return _drop_header(
        contents_df.select("file", "has_header", records).withColumn(
            "place", col("position") + 1
        )
    )


def _group_lines_into_records(
    lines_df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Group lines of large files into records in parallel. A line starts a record if the preceding quote count is even."""
    text = col("value")
    quote_count = octet_length(text) - octet_length(replace(text, lit('"')))
    window_args = {"by": ["file"], "stretch": "split", "order": ["serial"]}
    indexed_df = lines_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
        text,
        quote_count.alias("quotes"),
    )
    running_counts_df = with_running_totals(
        indexed_df,
        **window_args,
        amounts={"line_no": lit(1), "quotes_through": col("quotes")},
    )
    starts_record = (col("quotes_through") - col("quotes")) % 2 == 0
    is_header = (col("line_no") == 1) & _starts_with_header(text, column_names)
    numbered_df = with_running_totals(
        running_counts_df.filter(~(starts_record & text.isin("", "\r"))),
        **window_args,
        amounts={"place": starts_record.cast("int"), "headers": is_header.cast("int")},
    )
    record_text = array_join(
        sort_array(collect_list(struct("line_no", text)))["value"], "\n"
    )
    grouped_lines = numbered_df.groupBy(
        "file", "place", (col("headers") > 0).alias("has_header")
    )
    return _drop_header(
        grouped_lines.agg(regexp_replace(record_text, r"\r\z", "").alias("record"))
    )
