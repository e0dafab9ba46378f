"""Read game exports (CSV files with a header) from a single file or recursively from a folder.

All files, including hidden ones, are read by Spark's text reader and parsed with built-in functions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from rookmill.functions.csv_fields import parse_strict_integer, split_fields, unquote
from rookmill.operators.partitioning import estimate_size_bytes
from rookmill.session import create_isolated_session
from rookmill.sources import filesystem, listing
from rookmill.sources.schemas import GAMES
from rookmill.sources.tables import small_table

EXPORT_SUFFIX = ".csv"
LINE_SCHEMA = "file_path string, is_header boolean, line_text string"
# The low bits of monotonically_increasing_id() hold the row number within the partition.
ROW_BITS = 33


def read_games_csv(spark: SparkSession, location: str) -> DataFrame:
    """Load exports into the typed game table. Invalid values become null; their rows are kept.

    The first line of each file is its header, even if it is blank. Other lines are skipped only if
    they are empty or all spaces.
    """
    data_lines = read_export_lines(spark, location).filter(
        "NOT is_header AND trim(line_text) != ''"
    )
    columns = []
    for index, field in enumerate(StructType.fromDDL(GAMES)):
        text = F.nullif(unquote(F.get("fields", index)), F.lit(""))
        value = (
            parse_strict_integer(text, "int")
            if field.dataType == IntegerType()
            else text
        )
        columns.append(value.alias(field.name))
    return data_lines.select(split_fields(F.col("line_text")).alias("fields")).select(
        *columns
    )


def read_export_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read each export line exactly once, including from paths starting with ``.`` or ``_``.

    ``file_path`` is relative to ``location``, and ``is_header`` marks the first line of a file.
    """
    root = filesystem.qualify_path(spark, location).rstrip("/")
    fs, hadoop_path = filesystem.get_filesystem_and_path(spark, root)
    if fs.getFileStatus(hadoop_path).isDirectory():
        skipped = listing.list_skipped_entries(spark, root, EXPORT_SUFFIX)
        # Spark reads a hidden folder if it is passed explicitly, but never a hidden file.
        direct_paths = [
            root,
            *(f"{root}/{entry.path}" for entry in skipped if entry.is_folder),
        ]
        hidden_files = [entry.path for entry in skipped if not entry.is_folder]
    else:
        root, _, name = root.rpartition("/")
        hidden_files = [name] if listing.is_skipped(name, False) else []
        direct_paths = [] if hidden_files else [f"{root}/{name}"]

    session = create_isolated_session(spark, {})
    scans = [_scan_visible(session, root, direct_paths)] if direct_paths else []
    scans += [_scan_hidden(session, root, hidden_files)] if hidden_files else []
    _configure_one_split_per_task(
        session, sum(estimate_size_bytes(text_df) for text_df, _ in scans)
    )
    is_first_row = f"monotonically_increasing_id() % {2**ROW_BITS} = 0"
    is_header = F.expr(f"{is_first_row} AND _metadata.file_block_start = 0")
    line_dfs = [
        text_df.select(file_path, is_header, "value") for text_df, file_path in scans
    ]
    return reduce(DataFrame.union, line_dfs, small_table(spark, [], LINE_SCHEMA))


def _scan_visible(
    session: SparkSession, root: str, paths: list[str]
) -> tuple[DataFrame, Column]:
    reader = session.read.options(
        recursiveFileLookup=True, pathGlobFilter=f"*{EXPORT_SUFFIX}"
    )
    # Spark percent-encodes file paths, but a plus sign is literal and must not decode to a space.
    path = F.expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
    return reader.text([*map(filesystem.literal, paths)]), F.substr(
        path, F.lit(len(root) + 2)
    )


def _scan_hidden(
    session: SparkSession, root: str, paths: list[str]
) -> tuple[DataFrame, Column]:
    aliases, options = listing.create_viewfs_aliases(
        session, [f"{root}/{path}" for path in paths]
    )
    relative_paths = F.split(F.lit("\0".join(paths)), "\0")
    return (
        session.read.options(**options).text(aliases),
        relative_paths[F.expr("int(_metadata.file_name)")],
    )


def _configure_one_split_per_task(session: SparkSession, total_bytes: int) -> None:
    """Assign one file split per task, so that a header is the first row of its partition.

    A scan uses the split settings of the session that created it. Setting the file open cost equal
    to the split size prevents Spark from packing multiple splits into one partition.
    """
    sql_conf = session._jsparkSession.sessionState().conf()
    bytes_per_core = total_bytes // session.sparkContext.defaultParallelism + 1
    split_bytes = min(
        sql_conf.filesMaxPartitionBytes(),
        max(sql_conf.filesOpenCostInBytes(), bytes_per_core),
    )
    for name in ("maxPartitionBytes", "openCostInBytes"):
        session.conf.set(f"spark.sql.files.{name}", split_bytes)
    session.conf.unset("spark.sql.files.maxPartitionNum")
