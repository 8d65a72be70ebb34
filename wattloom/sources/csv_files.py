"""Read and write feeds as CSV files with a header row."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.sql import literal, quote
from wattloom.operators.columns import project, require_columns
from wattloom.operators.joins import broadcast_if_bounded
from wattloom.sources.files import Folder
from wattloom.sources.schemas import FORECAST, LINE_NO, OBSERVED, Source

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_INTEGER_TYPES = ("int", "bigint")

# Gzip is not splittable, so cap the records per file to let large tables be read in parallel.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 500_000,
}

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_INDEX_BITS = 33


def _resolve_source_path(spark: SparkSession, folder: str, source: Source) -> str:
    source_folder = Folder(spark, folder)
    candidates = [f"{name}.csv" for name in (source.name, source.export_name) if name]
    for name in candidates:
        if source_folder.holds(name):
            return f"{source_folder.path}/{name}"
    raise FileNotFoundError(f"{folder} holds no {' or '.join(candidates)}")


def _parse_integer_expr(name: str, data_type: str) -> str:
    """Build SQL to parse a string column as an integer. Accepts 7.0 for 7, as tools without nullable integers write."""
    column = quote(name)
    error_expr = (
        f"raise_error(concat({literal(f'{name} is not a whole number: ')}, {column}))"
    )
    trimmed = f"regexp_replace({column}, '[.]0*$', '')"
    parsed = f"coalesce(try_cast({column} AS {data_type}), try_cast({trimmed} AS {data_type}), {error_expr})"
    return f"if(length({column}) > 0, {parsed}, NULL)"


def _with_line_numbers(df: DataFrame) -> DataFrame:
    """Add a ``line_no`` column ordered by file name, then by split within the file, then by row within the split."""
    file_names = sorted(path.rpartition("/")[2] for path in df.inputFiles())
    split_bits = 63 - _ROW_INDEX_BITS - len(file_names).bit_length()
    start = "_metadata.file_block_start"
    length = "_metadata.file_block_length"
    max_split_index = 2**split_bits - 1
    overflow_error = "raise_error('a CSV file has too many splits; raise spark.sql.files.maxPartitionBytes')"
    # All splits of a file have the same length except the last, which is assigned the maximum index.
    split_index = (
        f"CASE WHEN {start} + {length} >= _metadata.file_size THEN {max_split_index}"
    )
    split_index += f" WHEN {start} div {length} < {max_split_index} THEN {start} div {length} ELSE {overflow_error} END"
    position_in_file = f"shiftleft(bigint({split_index}), {_ROW_INDEX_BITS}) + monotonically_increasing_id() % {2**_ROW_INDEX_BITS}"
    indexed_df = df.selectExpr(
        "*", "_metadata.file_name AS _file", f"{position_in_file} AS _within"
    )
    file_ranks = pa.table(
        {
            "_rank": pa.array(range(len(file_names)), pa.int64()),
            "_file": pa.array(file_names, pa.string()),
        }
    )
    ranked_df = indexed_df.join(
        broadcast_if_bounded(
            df.sparkSession.createDataFrame(file_ranks), len(file_names)
        ),
        "_file",
        "left",
    )
    return project(
        ranked_df,
        df.columns,
        {LINE_NO: f"shiftleft(_rank, {split_bits + _ROW_INDEX_BITS}) + _within"},
    )


def read_csv(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    """Read a feed from ``<folder>/<name>.csv``, either a single file or a folder of files with the same header.

    Columns are matched by name, in any order. A missing file, a missing required column or a value that
    cannot be parsed as its type raises an error. Undeclared columns are read as additional measures for weather
    feeds and ignored for other feeds. A missing ``line_no`` column is generated from file name and row position.
    """
    path = _resolve_source_path(spark, folder, source)
    # Only string columns can contain line breaks. The large feeds have none, so their files remain splittable.
    options = {**_CSV_OPTIONS, "multiLine": "string" in source.columns.values()}
    header = spark.read.options(**options).csv(path).columns
    names = [source.export_headers.get(raw_name, raw_name) for raw_name in header]
    require_columns([*names, LINE_NO], source.required, path)

    column_types = {
        name: data_type
        for name, data_type in source.columns.items()
        if name in (*names, LINE_NO)
    }
    if source in (OBSERVED, FORECAST):
        column_types |= {name: "double" for name in names if name not in column_types}

    read_types = dict.fromkeys(names, "string")
    column_exprs = {}
    for name, data_type in column_types.items():
        if name not in names:
            column_exprs[name] = LINE_NO
        elif data_type in _INTEGER_TYPES:
            column_exprs[name] = _parse_integer_expr(name, data_type)
        elif data_type == "string":
            column_exprs[name] = f"nullif({quote(name)}, '')"
        else:
            read_types[name], column_exprs[name] = data_type, quote(name)

    schema = ", ".join(
        f"{quote(raw_name)} {read_types[name]}" for raw_name, name in zip(header, names)
    )
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "positiveInf": "inf",
        "negativeInf": "-inf",
    }
    df = spark.read.schema(schema).options(**options, **strict_options).csv(path)
    if LINE_NO in column_types and LINE_NO not in names:
        df, names = _with_line_numbers(df), [*names, LINE_NO]
    return project(df.toDF(*names), [], column_exprs)


def write_csv(df: DataFrame, path: str, *, compressed: bool = False) -> None:
    """Write ``df`` to a new folder of CSV files, gzipped if ``compressed``, that round-trips through ``read_csv``."""
    options = _CSV_OPTIONS | (_GZIP_OPTIONS if compressed else {})
    df.write.options(**options, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
        path
    )
