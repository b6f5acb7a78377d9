"""Range-partition appended facts by `transaction_id`, so that updating a fact rewrites only its range.

Both the range size and the number of ranges grow with the square root of the table's row count. A load too small to
fill a range is stored as its own part until enough small parts accumulate to compact. A part's name encodes whether
it is small, and whether its facts were priced at write time or carried over from other parts.
"""

import math
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.storage.table import Parts, Table

# Rows per range = RANGE_FACTOR * sqrt(table rows): 32,000 for a million rows, 32 million for a trillion.
RANGE_FACTOR = 32
MAX_SHORT_PARTS = 8
# Multiples of the range size: files averaging below the first are repartitioned, and files above the second are split.
SHORTEST_RUN, LONGEST_RUN = 0.25, 1.5
PRICED, CARRIED = "priced", "carried"
_SMALL_PART_LABEL = "short"
_KEY = "transaction_id"


def stage_ranges(
    table: Table, facts: DataFrame, expected_rows: int, origin: str
) -> Parts:
    """Stage approximately `expected_rows` facts as one part per id range. `origin` is PRICED or CARRIED."""
    num_ranges = int(expected_rows / _target_range_size(table, expected_rows))
    base_name = f"{origin}-{uuid4().hex}"
    if num_ranges <= 1:
        return table.stage(
            facts, base_name if num_ranges else f"{base_name}-{_SMALL_PART_LABEL}"
        )
    staged_parts = table.stage_pieces(
        facts.repartitionByRange(num_ranges, _KEY), F.spark_partition_id(), _KEY
    )
    return {f"{base_name}-{part}": folder for part, folder in staged_parts.items()}


def stage_filtered_parts(
    table: Table, parts: Parts, keep: Callable[[DataFrame], DataFrame]
) -> Parts:
    """Apply the `keep` filter to the facts in `parts` and stage the result as CARRIED.

    Filtering preserves range partitioning, so files are rewritten without a shuffle. Oversized files are split into
    chunks of consecutive rows, one part each. Files are repartitioned by id only if they would produce many tiny parts.
    """
    facts = table.read_parts(parts)
    range_size = _target_range_size(table)
    row_count = facts.count()
    if (
        row_count < 2 * range_size
        or row_count < len(facts.inputFiles()) * SHORTEST_RUN * range_size
    ):
        return stage_ranges(table, keep(facts), row_count, CARRIED)
    chunk_id = F.expr(
        f"xxhash64(_metadata.file_path, _metadata.row_index DIV {math.ceil(LONGEST_RUN * range_size)})"
    )
    staged_parts = table.stage_pieces(
        keep(facts.withColumn("_run", chunk_id)), F.col("_run"), _KEY
    )
    base_name = f"{CARRIED}-{uuid4().hex}"
    return {f"{base_name}-{part}": folder for part, folder in staged_parts.items()}


def compact_small_parts(table: Table) -> None:
    """Compact small parts once there are more than MAX_SHORT_PARTS, to limit the folders created by small batches."""
    small_parts = {
        part: folder
        for part, folder in table.head.parts.items()
        if part.endswith(_SMALL_PART_LABEL)
    }
    if len(small_parts) > MAX_SHORT_PARTS:
        facts = table.read_parts(small_parts)
        table.swap_parts(
            small_parts,
            stage_ranges(table, facts, facts.count(), CARRIED),
            table.head.note,
        )


def newly_priced(parts: Parts) -> Parts:
    """Return all parts except CARRIED ones, whose amounts reflect historical prices."""
    return {
        part: folder for part, folder in parts.items() if not part.startswith(CARRIED)
    }


def _target_range_size(table: Table, expected_rows: int = 0) -> float:
    return RANGE_FACTOR * math.sqrt(max(table.read().count(), expected_rows, 1))
