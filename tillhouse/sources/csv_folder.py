"""Read the CSV files under a folder as text chunks small enough for a single task.

Files are read in blocks, in parallel for large files, and split into chunks of complete records,
each of which repeats the header. Spark's CSV reader cannot do this, since files are not splittable
in multiline mode.

A block's initial quote state is unknown when it is read. Each line is therefore evaluated for both
cases (starting inside and outside quotes), the state is propagated across the file's blocks to
determine which case applies, and each line is then assigned to its record.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import MalformedExportError
from tillhouse.folder import Folder, get_input_file_uris, escape_glob
from tillhouse.functions.csv_text import ends_in_quotes
from tillhouse.operators.frames import create_local_df, with_stage_boundary
from tillhouse.scratch import materialize

_FILE_NAME = "substring_index(file_path, '/', -1) AS file_name"
_IS_BLANK_LINE = r"line IN ('', '\r')"
_QUOTE_STATE_COLUMNS = ("from_outside", "from_inside")
_LINE_WINDOW = "PARTITION BY file_path, block ORDER BY place"
_BLOCK_WINDOW = "PARTITION BY file_path ORDER BY block"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def read_csv_chunks(
    spark: SparkSession, folder: str, chunk_size: int = 2000
) -> DataFrame:
    """Read a folder's CSV files recursively as ``file_path``, ``file_name`` and ``file_text``.

    Each file produces one row for its header and one per ``chunk_size`` records. Subfolders whose
    names begin with ``_`` or ``.``, which Spark normally skips, are included.
    """
    export = Folder(spark, folder)
    if not export.exists():
        raise MalformedExportError(f"there is no export at {folder}")
    roots = [
        escape_glob(root) for root in (export.location, *export.hidden_subfolders())
    ]
    lines = spark.read.text(
        roots, lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    paths = create_local_df(
        spark, [(uri,) for uri in get_input_file_uris(lines)], "file_path string"
    )
    return _build_chunks(
        _with_record_numbers(lines.selectExpr("*", "_metadata.*")), paths, chunk_size
    )


def _with_record_numbers(lines: DataFrame) -> DataFrame:
    """Add ``record_no``, the index of each line's record within its file. The header is record 0."""
    lines = lines.select(
        "file_path",
        F.expr("file_block_start AS block"),
        F.monotonically_increasing_id().alias("place"),
        F.expr("value AS line"),
        ends_in_quotes("value").alias("open_from_outside"),
        ends_in_quotes(F.concat(F.lit('"'), "value")).alias("open_from_inside"),
    )
    lines = _accumulate_quote_state(lines, _LINE_WINDOW).selectExpr(
        "*",
        *(
            f"int(NOT open_{state} AND NOT {_IS_BLANK_LINE}) AS ends_{state}"
            for state in _QUOTE_STATE_COLUMNS
        ),
    )
    record_count = "IF(starts_inside, ends_from_inside, ends_from_outside)"
    blocks = lines.groupBy("file_path", "block").agg(
        *(
            F.expr(f"max_by(open_{state}, place) AS open_{state}")
            for state in _QUOTE_STATE_COLUMNS
        ),
        *(
            F.expr(f"sum(ends_{state}) AS ends_{state}")
            for state in _QUOTE_STATE_COLUMNS
        ),
    )
    block_start_states = (
        _accumulate_quote_state(blocks, _BLOCK_WINDOW)
        .selectExpr(
            "*",
            f"lag(open_from_outside, 1, false) OVER ({_BLOCK_WINDOW}) AS starts_inside",
        )
        .selectExpr(
            "file_path",
            "block",
            "starts_inside",
            f"coalesce(sum({record_count}) OVER ({_BLOCK_WINDOW} {_PRECEDING_ROWS_FRAME}), 0) AS earlier_records",
            f"sum({record_count}) OVER (PARTITION BY file_path) AS closed_records",
        )
    )
    preceding_record_counts = {
        f"ends_{state}": F.expr(
            f"coalesce(sum(ends_{state}) OVER ({_LINE_WINDOW} {_PRECEDING_ROWS_FRAME}), 0)"
        )
        for state in _QUOTE_STATE_COLUMNS
    }
    return (
        lines.withColumns(preceding_record_counts)
        .join(with_stage_boundary(block_start_states), ["file_path", "block"])
        .withColumn("record_no", F.expr(f"earlier_records + {record_count}"))
        # An unclosed quote turns the rest of the file into one record, so it cannot be loaded. The
        # lines with quotes are enough to detect the error and to count that record's fields.
        .filter(
            f"""record_no < closed_records OR {_IS_BLANK_LINE} OR contains(line, '"')"""
        )
    )


def _accumulate_quote_state(df: DataFrame, window: str) -> DataFrame:
    """Replace each row's quote state transition with the cumulative one through that row.

    A row either preserves the state, toggles it, or resets it to a fixed value. The resulting state
    is the last reset value (or the initial state if there is none) with all later toggles applied.
    """
    running_window = f"OVER ({window} ROWS UNBOUNDED PRECEDING)"
    is_toggled = (
        f"count_if(open_from_outside AND NOT open_from_inside) {running_window} % 2 = 1"
    )
    reset_state = (
        "IF(open_from_outside = open_from_inside, open_from_outside <> swapped, NULL)"
    )
    states = {
        "open_from_outside": F.expr("coalesce(forced, false) <> swapped"),
        "open_from_inside": F.expr("coalesce(forced, true) <> swapped"),
    }
    return (
        df.withColumn("swapped", F.expr(is_toggled))
        .withColumn("forced", F.expr(f"last({reset_state}, true) {running_window}"))
        .withColumns(states)
    )


def _build_chunks(lines: DataFrame, paths: DataFrame, chunk_size: int) -> DataFrame:
    text = r"array_join(sort_array(collect_list(struct(block, place, line))).line, '\n') || '\n'"
    chunk_id = F.expr(f"(record_no + {chunk_size - 1}) DIV {chunk_size} AS piece")
    chunk_texts = lines.groupBy("file_path", chunk_id).agg(F.expr(f"{text} AS text"))
    chunks = materialize(
        chunk_texts.selectExpr("*", _FILE_NAME), partition_by=["file_name"]
    )
    headers = materialize(
        chunks.filter("piece = 0").selectExpr("file_path", "text AS header")
    )
    chunks_with_header = chunks.join(headers, "file_path").selectExpr(
        "file_path", "file_name", "IF(piece = 0, header, header || text) AS file_text"
    )
    # Spark lists zero-byte files but returns no rows for them, which would hide a failed export.
    empty_files = paths.join(headers, "file_path", "left_anti")
    return chunks_with_header.union(
        empty_files.selectExpr("file_path", _FILE_NAME, "'' AS file_text")
    )
