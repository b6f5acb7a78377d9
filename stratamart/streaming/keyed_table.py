"""A merge-on-read table that supports streaming upserts without a full rewrite per batch."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratamart.frames import ColumnNames, name_list
from stratamart.operators.id_sets import IdSet
from stratamart.operators.latest import get_max_row_per_group
from stratamart.operators.lookup import filter_by_key_range, filter_by_keys
from stratamart.schemas import BIGINT, BOOLEAN, columns
from stratamart.sizes import has_small_inputs
from stratamart.storage.location import Location
from stratamart.storage.table import Parts, Table

# Tiered compaction factor: this many batches are compacted into one part, this many such parts into one, and so on.
PARTS_PER_FOLD = 8
# Maximum number of values for point lookups in an ordered table. Larger lookups use a range scan.
MAX_POINT_LOOKUPS = 500
# Lookups read whole Parquet pages, so ordered tables use small pages.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
# Spark pushes down IN lists up to this size value by value, and longer ones as a min/max range.
_MAX_IN_LIST_SIZE = 10

_CHANGE_METADATA_SCHEMA = columns(_batch=BIGINT, _deleted=BOOLEAN)


class KeyedTable:
    """A merge-on-read table: each batch appends only its changed rows, and reads return the latest row per key.

    Each batch reads the snapshot from before that batch and is committed at most once. Replaying a batch after a
    crash is therefore idempotent, regardless of which of the job's tables the first attempt had written.

    Keys that increase over time are pruned by range. For other keys, set `ordered` to sort each part by key.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        key: ColumnNames,
        ordered: bool = False,
    ):
        self.ordered = ordered
        self.key = name_list(key)
        self.columns = schema.names
        self.changes = Table(
            location,
            StructType([*schema, *_CHANGE_METADATA_SCHEMA]),
            options=_SMALL_PAGE_OPTIONS if ordered else None,
        )

    def read(self, only: Sequence[str] = ()) -> DataFrame:
        """Return the current rows. `only` selects columns before the shuffle and must include the key."""
        return self._current(self.changes.read(), only)

    def rows_before(
        self, batch_id: int, keys_df: DataFrame, only: Sequence[str] = ()
    ) -> DataFrame:
        """Return the rows in the pre-batch snapshot that match `keys_df`, which has some or all key columns."""
        parts = self._parts_before(batch_id)
        join_keys = keys_df.columns
        changes_df = self.changes.read_parts(parts)
        if not parts:
            return self._current(changes_df, only)
        if self.ordered:
            changes_df = _push_down_key_filter(changes_df, keys_df, join_keys[0])
        if join_keys != self.key:
            return self._current(filter_by_keys(changes_df, keys_df.distinct()), only)
        if keys_df.schema[join_keys[0]].dataType == BIGINT and not has_small_inputs(
            keys_df
        ):
            changes_df = IdSet(keys_df, join_keys[0]).narrow(changes_df)
        # The full key is unique within each part, so there are no hot keys and later steps can reuse one shuffle.
        return self._current(
            filter_by_key_range(changes_df, keys_df, join_keys[0]).join(
                keys_df.distinct(), join_keys, "left_semi"
            ),
            only,
        )

    def improvements(
        self,
        batch_id: int,
        candidates_df: DataFrame,
        precedence: Column,
        keys: DataFrame,
        only: Sequence[str] = (),
    ) -> DataFrame:
        """Return candidates that are new or have higher `precedence` than the existing row, attached as `stored`.

        Expects one candidate per key. `keys` holds the rows they were selected from, which are cheaper to reread.
        """
        existing_df = self.rows_before(batch_id, keys.select(self.key), only)
        comparison_df = existing_df.select(
            *self.key,
            F.struct(existing_df.columns).alias("stored"),
            precedence.alias("_held"),
        )
        return (
            candidates_df.join(comparison_df, self.key, "left")
            .filter(F.isnull("stored") | (precedence > F.col("_held")))
            .drop("_held")
        )

    def upsert(
        self, batch_id: int, df: DataFrame, delete_when: Column | bool = False
    ) -> DataFrame:
        """Idempotently commit a batch's changes (at most one row per key) and return the committed rows."""
        part = str(batch_id)
        if part not in self.changes.head.parts:
            changes_df = df.withColumns(
                {
                    "_batch": F.lit(batch_id),
                    "_deleted": F.lit(delete_when).eqNullSafe(True),
                }
            )
            self.changes.commit(
                {**self._folded_before(batch_id), **self._stage(changes_df, part)}
            )
        return self.changes.read_parts({part: self.changes.head.parts[part]})

    def _folded_before(self, batch_id: int) -> Parts:
        """Return the parts before the batch, compacting the newest if due. Older rows are rewritten less often."""
        parts, batch_span = self._parts_before(batch_id), 1
        while batch_id and batch_id % (batch_span * PARTS_PER_FOLD) == 0:
            batch_span *= PARTS_PER_FOLD
        if batch_span == 1:
            return parts
        older_parts = {
            batch: folder
            for batch, folder in parts.items()
            if int(batch) < batch_id - batch_span
        }
        recent_changes_df = self.changes.read_parts(
            {
                batch: folder
                for batch, folder in parts.items()
                if batch not in older_parts
            }
        )
        latest_df = get_max_row_per_group(recent_changes_df, self.key, "_batch")
        # Tombstones must be retained while an older part may still contain their keys.
        compacted_df = latest_df if older_parts else latest_df.filter("NOT _deleted")
        return {**older_parts, **self._stage(compacted_df, str(batch_id - 1))}

    def _stage(self, df: DataFrame, part: str) -> Parts:
        if self.ordered:
            df = df.repartitionByRange(*self.key).sortWithinPartitions(*self.key)
        return self.changes.stage(df, part)

    def _parts_before(self, batch_id: int) -> Parts:
        parts = self.changes.head.parts
        if any(int(batch) > batch_id for batch in parts):
            raise RuntimeError(
                f"{self.changes.location} is ahead of its stream, whose checkpoint must have been lost"
            )
        return {
            batch: folder for batch, folder in parts.items() if int(batch) < batch_id
        }

    def _current(self, changes_df: DataFrame, only: Sequence[str] = ()) -> DataFrame:
        projected_df = changes_df.select(*(only or self.columns), "_batch", "_deleted")
        return (
            get_max_row_per_group(projected_df, self.key, "_batch")
            .filter("NOT _deleted")
            .drop("_batch", "_deleted")
        )


def _push_down_key_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter to the key values in `keys_df` using predicate pushdown, or return `df` as is if there are too many."""
    values = [
        row[0]
        for row in keys_df.select(key).distinct().limit(MAX_POINT_LOOKUPS + 1).collect()
    ]
    if len(values) > MAX_POINT_LOOKUPS:
        return df
    chunks = [
        values[start : start + _MAX_IN_LIST_SIZE]
        for start in range(0, len(values), _MAX_IN_LIST_SIZE)
    ]
    return df.filter(reduce(operator.or_, map(F.col(key).isin, chunks), F.lit(False)))
