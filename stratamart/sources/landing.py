"""Batch and streaming readers for the landing folder, and a writer that lands lines as files.

A delivery is a single file or, if too large for one writer, a folder of the same name containing part files
ordered by name. Either form is read in parallel by input split. Producers must write a delivery under a
temporary name and then move it into place atomically.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from stratamart.frames import alias_columns, create_local_df
from stratamart.schemas import BIGINT, TEXT, TIME, columns
from stratamart.sources.feeds import Delivery, Feed
from stratamart.sources.lines import parse_lines
from stratamart.storage.location import Location, TemporaryFolder
from stratamart.storage.scratch import materialize
from stratamart.storage.table import COMPRESSION

# Approximate number of lines per part file. Each part is written by one task.
LINES_PER_PART = 250_000

# Split on line feeds only, so that an embedded carriage return stays inside its field.
_LINE_END = "\n"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SPLIT_OFFSETS_SCHEMA = columns(
    _path=TEXT, _split=BIGINT, file_name=TEXT, file_ts=TIME, _shift=BIGINT
)
_FILE_LAYOUT_SCHEMA = columns(file_name=TEXT, first_task=BIGINT, part_length=BIGINT)

# Takes all file names and returns the selected ones.
FileSelector = Callable[[list[str]], Iterable[str]]


def list_pending_deliveries(landing: Location, feed: Feed) -> list[Delivery]:
    """List the feed's deliveries in the landing folder, oldest first."""
    return feed.deliveries(landing.names(f"{feed.prefix}_*.csv"))


def read_deliveries(
    landing: Location,
    feed: Feed,
    deliveries: Sequence[Delivery],
    archive: Location | None = None,
) -> DataFrame:
    """Read deliveries and parse them with `parse_text`, falling back to `archive` for any no longer in `landing`."""
    names = [delivery.file_name for delivery in deliveries]
    paths = [
        (
            archive / name
            if archive and not (landing / name).exists()
            else landing / name
        ).uri
        for name in names
    ]
    return parse_text(
        _with_file_metadata(landing.spark.read.text(paths, lineSep=_LINE_END)), feed
    )


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that, unlike Spark's default, does not skip files with an old modification time."""
    return spark.readStream.option("maxFileAge", "36500d")


def stream_text(landing: Location, feeds: Iterable[Feed]) -> DataFrame:
    """Stream the raw text of the feeds' files as they arrive. Pass each micro-batch to `parse_text`."""
    return _with_file_metadata(
        file_stream(landing.spark).text(
            _file_pattern(landing, feeds), lineSep=_LINE_END
        )
    )


def stream_paths(landing: Location, feeds: Iterable[Feed]) -> DataFrame:
    """Stream the paths of the feeds' files as they arrive, without opening the files."""
    reader = file_stream(landing.spark).format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return reader.load(_file_pattern(landing, feeds)).select(
        F.col("path").alias("_path")
    )


def get_batch_deliveries(
    batch_df: DataFrame, feeds: Iterable[Feed]
) -> dict[Feed, list[Delivery]]:
    """Return each feed's deliveries in a `stream_text` or `stream_paths` micro-batch, oldest first."""
    paths = [row[0] for row in batch_df.select("_path").distinct().collect()]
    return {
        feed: sorted(
            {match for path in paths for match in _parse_delivery_path(path, feed)}
        )
        for feed in feeds
    }


def parse_text(text: DataFrame, feed: Feed) -> DataFrame:
    """Parse the feed's data lines into `file_name`, `file_ts`, `line_no` and the columns from `parse_lines`.

    The text is parsed once and materialized. Line numbers are derived from each line's position in its split
    and the line counts of the preceding splits, which avoids sorting a file or processing it in a single task.
    `line_text` is kept only for lines that a load may need to quarantine.
    """
    parsed_df = parse_lines(
        text.withColumn("_place", F.monotonically_increasing_id()), feed
    )
    may_be_quarantined = (
        F.lit(feed.updates) | F.isnotnull("reason") | F.isnull(feed.key)
    )
    pruned_df = parsed_df.withColumn(
        "line_text", F.when(may_be_quarantined, F.col("line_text"))
    )
    materialized_df = materialize(pruned_df, compression=COMPRESSION)
    # Safe to broadcast: one row per input split, and Spark already held that list in memory to plan the scan.
    offsets_df = F.broadcast(
        create_local_df(
            text.sparkSession,
            _compute_split_offsets(materialized_df, feed),
            _SPLIT_OFFSETS_SCHEMA,
        )
    )
    return (
        materialized_df.join(offsets_df, ["_path", "_split"])
        .withColumn("line_no", F.col("_place") + F.col("_shift"))
        .filter("line_no > 1 AND line_text IS DISTINCT FROM ''")
        .select(
            "file_name",
            "file_ts",
            "line_no",
            "line_text",
            *feed.columns,
            "reason",
            "field_no",
        )
    )


def write_files(
    lines_df: DataFrame,
    folder: Location,
    select_files: FileSelector = list,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write lines back out as the files selected by `select_files`, publishing each file atomically.

    A large file is written by several tasks as a folder of part files. If a file has no line 1, an empty one is
    prepended so that its first data line is not mistaken for the header.
    """
    lines_df = lines_df.filter("line_no >= 1")
    agg_exprs = alias_columns(
        lines=F.count("*"), first=F.min("line_no"), last=F.max("line_no")
    )
    stats = {
        file.file_name: file
        for file in lines_df.groupBy("file_name").agg(*agg_exprs).collect()
    }
    layout, n_tasks = [], 0
    for name in select_files(sorted(stats)):
        n_parts = math.ceil(stats[name].lines / lines_per_part)
        layout.append(
            {
                "file_name": name,
                "first_task": n_tasks,
                "part_length": (stats[name].last - 1) // n_parts + 1,
            }
        )
        n_tasks += n_parts
    if not layout:
        return
    # Safe to broadcast: the layout has one row per file, regardless of file size.
    sorted_df = (
        lines_df.join(
            F.broadcast(
                create_local_df(lines_df.sparkSession, layout, _FILE_LAYOUT_SCHEMA)
            ),
            "file_name",
        )
        .repartitionById(
            n_tasks, F.expr("int(first_task + (line_no - 1) DIV part_length)")
        )
        .sortWithinPartitions("first_task", "line_no")
    )
    with TemporaryFolder(folder.parent) as staging:
        sorted_df.select("first_task", "line_text").write.partitionBy(
            "first_task"
        ).text(staging.uri, lineSep="\r\n")
        for file in layout:
            staged_folder = staging / f"first_task={file['first_task']}"
            if stats[file["file_name"]].first > 1:
                (staged_folder / "part-").write_once("\r\n")
            n_parts = staged_folder.names("part-*")
            (
                staged_folder / n_parts[0] if len(n_parts) == 1 else staged_folder
            ).move_to(folder / file["file_name"])


def _file_pattern(landing: Location, feeds: Iterable[Feed]) -> str:
    return f"{landing}/{{{','.join(feed.prefix for feed in feeds)}}}_*.csv"


def _with_file_metadata(text: DataFrame) -> DataFrame:
    return text.selectExpr(
        "_metadata.file_path AS _path",
        "_metadata.file_block_start AS _split",
        "if(endswith(value, char(13)), left(value, length(value) - 1), value) AS line_text",
    )


def _parse_delivery_path(path: str, feed: Feed) -> list[Delivery]:
    """Return the delivery matching the file's name or its parent folder's name, as a list of at most one item."""
    return feed.deliveries(path.split("/")[-2:])[:1]


def _compute_split_offsets(lines_df: DataFrame, feed: Feed) -> list[dict]:
    """For each input split of a delivery, compute the offset that converts `_place` to a line number."""
    splits = (
        lines_df.groupBy("_path", "_split").agg(F.min("_place"), F.count("*")).collect()
    )
    cumulative_lines = Counter()
    offsets = []
    # Sort by path length first, so that part-100000 follows part-99999.
    for path, split, first_row_id, line_count in sorted(
        splits, key=lambda row: (len(row[0]), *row)
    ):
        for delivery in _parse_delivery_path(path, feed):
            metadata = {
                "_path": path,
                "_split": split,
                "file_name": delivery.file_name,
                "file_ts": delivery.stamp,
            }
            offsets.append(
                {**metadata, "_shift": cumulative_lines[delivery] + 1 - first_row_id}
            )
            cumulative_lines[delivery] += line_count
    return offsets
