"""Read and write raw text files with one row per line."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, monotonically_increasing_id, when

from corpuslens.sources.files import escape_glob

# Field delimiter used by both raw files.
SEPARATOR = ";"

_BYTE_ORDER_MARK = "\ufeff"

# monotonically_increasing_id() starts each partition at a multiple of this value.
_IDS_PER_PARTITION = 2**33


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every ``line`` of a file, or of all files under a folder, including empty lines.

    Spark's CSV reader is unsuitable here: it skips empty lines and treats missing fields as
    empty, so short lines could not be detected and quarantined.
    """
    return spark.read.schema("line string").text(
        escape_glob(path), recursiveFileLookup=True
    )


def first_line(lines_df: DataFrame) -> str | None:
    """Return the first line of a ``read_lines`` DataFrame, with input files sorted by path."""
    for file_uri in sorted(lines_df.inputFiles()):
        file_df = read_lines(lines_df.sparkSession, unquote(file_uri))
        if row := file_df.filter("_metadata.file_block_start = 0").first():
            return row.line
    return None


def restore_files(lines_df: DataFrame, folder: str) -> str:
    """Write a table of ``line_no`` and ``line`` back to text files in a new folder.

    The first line goes in the first file. The rest are left unordered to avoid a global sort.
    """
    # Readers strip one byte order mark (BOM) per file, so double it if a file's first line has one.
    line = col("line")
    is_file_start = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    bom_prefix = when(
        is_file_start & line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    first_row = lines_df.select("line_no").orderBy("line_no").first()
    is_first = col("line_no") == (first_row and first_row.line_no)
    for name, condition in {"first": is_first, "rest": ~is_first}.items():
        lines_df.filter(condition).select(concat(bom_prefix, line)).write.text(
            f"{folder}/{name}"
        )
    return folder
