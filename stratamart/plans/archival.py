"""Retain the latest file per source in each zone and archive the older files."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.frames import alias_columns, create_local_df, union_all
from stratamart.functions.dates import reverse_time_sort_key, file_stamp
from stratamart.functions.numbers import total
from stratamart.operators.latest import get_max_row_per_group
from stratamart.quality.gate import GateReport, record_gate
from stratamart.schemas import FILE_LISTING_SCHEMA, TEXT, columns
from stratamart.sources.feeds import FEEDS, Feed
from stratamart.storage.bulk_files import list_files, move_files
from stratamart.storage.scratch import materialize, scratch_scope
from stratamart.storage.warehouse import LANDING_FOLDER, Warehouse

# Maps each zone that can contain source files to its folder.
ZONES = {"sftp": LANDING_FOLDER, "bronze": "bronze", "silver": "silver"}
MANIFEST_TABLE = "control/archival_manifest"
LISTING_TABLE = "control/file_listing"


def archive_files(
    warehouse: Warehouse, listing: DataFrame | None = None, dry_run: bool = False
) -> DataFrame:
    """Write the archival manifest, move the files, write the updated listing, and return the manifest.

    The zones are scanned unless a `listing`, such as an object store inventory report, is provided. With `dry_run`,
    no files are moved. The latest file is never moved, so a rerun after a crash plans exactly the remaining moves.
    """
    with scratch_scope(warehouse.spark):
        if listing is None:
            listing = materialize(
                list_files(warehouse.root, list(ZONES.values()), warehouse.serial_files)
            )
        manifest_table = warehouse.table(MANIFEST_TABLE)
        manifest_table.replace(build_archival_manifest(listing))
        manifest = manifest_table.read()
        moves = get_planned_moves(manifest)
        if not dry_run:
            move_files(warehouse.root, moves, warehouse.serial_files)
        warehouse.table(LISTING_TABLE, FILE_LISTING_SCHEMA).replace(
            apply_moves_to_listing(listing, moves)
        )
    return manifest


def check_landing(
    warehouse: Warehouse, manifest: DataFrame, required_zones: Collection[str] = ()
) -> GateReport:
    """Record a manifest's `landing_checks` as the archival gate, for when the folders cannot be scanned directly."""
    return record_gate(warehouse, "archival", landing_checks(manifest, required_zones))


def run_landing_gate(
    warehouse: Warehouse, required_zones: Collection[str] = ()
) -> GateReport:
    """Scan the folders and record the active and archived file counts per zone and source.

    Each result's `status` is 'MISSING', 'OK' (with the single active `file_name`) or 'SEVERAL'. 'SEVERAL' always
    fails the gate; 'MISSING' fails it only in `required_zones`.
    """
    zone_sources = [
        {
            "zone_name": zone,
            "source_name": feed.name,
            "folder": f"archive/{zone}/{feed.name}",
        }
        for zone in ZONES
        for feed in FEEDS
    ]
    archives = create_local_df(
        warehouse.spark,
        zone_sources,
        columns(zone_name=TEXT, source_name=TEXT, folder=TEXT),
    )
    folders = [
        *ZONES.values(),
        *[zone_source["folder"] for zone_source in zone_sources],
    ]
    with scratch_scope(warehouse.spark):
        listing = materialize(
            list_files(warehouse.root, folders, warehouse.serial_files)
        )
        files_per_folder = listing.groupBy(
            F.substring_index("file_path", "/", 3).alias("folder")
        ).count()
        counts_df = (
            union_all(
                [
                    _match_files_to_sources(listing),
                    archives.join(files_per_folder, "folder", "left"),
                ]
            )
            .groupBy("zone_name", "source_name")
            .agg(
                *alias_columns(
                    active_files=F.count("file_name"),
                    archived_files=total("count"),
                    first=F.min("file_name"),
                )
            )
        )
        local_counts_df = warehouse.spark.createDataFrame(counts_df.toArrow())
    checks = local_counts_df.drop("first").withColumn(
        "status", _file_count_status(F.col("active_files"), required_zones)
    )
    report_columns = {
        "status": F.expr(
            "CASE active_files WHEN 0 THEN 'MISSING' WHEN 1 THEN 'OK' ELSE 'SEVERAL' END"
        ),
        "file_name": F.expr("if(active_files = 1, first, NULL)"),
    }
    return replace(
        record_gate(warehouse, "archival", checks),
        results=local_counts_df.withColumns(report_columns).drop("first"),
    )


def build_archival_manifest(listing: DataFrame) -> DataFrame:
    """Return the archival outcome of each file in a zone, with one row per source whose prefix is in the file name.

    The file with the latest timestamp in its name is marked 'KEEP' (ties go to the smallest path), and the other
    timestamped files 'ARCHIVE'. Files without a valid timestamp are 'UNPARSEABLE' and stay in place for manual
    review. Modification times are ignored because copying a file changes them.
    """
    files = _match_files_to_sources(listing)
    path = F.col("file_path")
    newest_first = F.struct(reverse_time_sort_key("file_ts"), path)
    # Safe to broadcast: at most one row per zone and source, regardless of the listing size.
    latest_files = F.broadcast(
        files.filter("file_ts IS NOT NULL")
        .groupBy("zone_name", "source_name")
        .agg(F.min(newest_first)["file_path"].alias("kept_path"))
    )
    outcome = (
        F.when(F.isnull("file_ts"), "UNPARSEABLE")
        .when(path == F.col("kept_path"), "KEEP")
        .otherwise("ARCHIVE")
    )
    archive_path = F.concat_ws(
        "/", F.lit("archive"), "zone_name", "source_name", "file_name"
    )
    return (
        files.join(latest_files, ["zone_name", "source_name"], "left")
        .withColumn("outcome", outcome)
        .withColumn(
            "final_path",
            F.when(F.col("outcome") == "ARCHIVE", archive_path).otherwise(path),
        )
        .select(
            "file_path", "source_name", "zone_name", "file_ts", "outcome", "final_path"
        )
    )


def get_planned_moves(manifest: DataFrame) -> DataFrame:
    """Return one move per file to archive, even if its name matches multiple source prefixes."""
    return (
        manifest.filter("outcome = 'ARCHIVE'")
        .groupBy("file_path")
        .agg(F.min("final_path").alias("final_path"))
    )


def apply_moves_to_listing(listing: DataFrame, moves: DataFrame) -> DataFrame:
    """Return the listing after the moves, deduplicated by path. A moved file overwrites any file at its destination."""
    updated_listing = listing.join(moves, "file_path", "left").withColumns(
        {
            "file_path": F.coalesce("final_path", "file_path"),
            "arrived": F.isnotnull("final_path"),
        }
    )
    return get_max_row_per_group(updated_listing, "file_path", "arrived").select(
        listing.columns
    )


def landing_checks(
    manifest: DataFrame, required_zones: Collection[str] = ()
) -> DataFrame:
    """Return file counts before and after archival for every zone and source.

    The status is 'FAIL' if more than one file remains, or if none remains in one of the `required_zones`.
    """
    zone_sources = [
        {"zone_name": zone, "source_name": feed.name}
        for zone in ZONES
        for feed in FEEDS
    ]
    zone_sources_df = create_local_df(
        manifest.sparkSession, zone_sources, columns(zone_name=TEXT, source_name=TEXT)
    )
    return (
        union_all([manifest, zone_sources_df])
        .groupBy("zone_name", "source_name")
        .agg(
            *alias_columns(
                files_before=F.count("file_path"),
                files_archived=F.expr("count_if(outcome = 'ARCHIVE')"),
            )
        )
        .withColumn("files_left", F.expr("files_before - files_archived"))
        .withColumn("status", _file_count_status(F.col("files_left"), required_zones))
    )


def _file_count_status(file_count: Column, required_zones: Collection[str]) -> Column:
    if unknown := set(required_zones) - set(ZONES):
        raise ValueError(f"no such zones: {sorted(unknown)}")
    is_missing = (file_count == 0) & F.col("zone_name").isin(list(required_zones))
    return F.when((file_count > 1) | is_missing, "FAIL").otherwise("OK")


def _match_files_to_sources(listing: DataFrame) -> DataFrame:
    path = F.col("file_path")
    file_name = F.col("file_name")
    zone_name = F.coalesce(
        *[
            F.when(path.rlike(rf"\A{folder}/[^/]*\z"), zone)
            for zone, folder in ZONES.items()
        ]
    )

    def extract_timestamp_digits(feed: Feed) -> Column:
        """Extract the file name's timestamp digits: null if the feed prefix is absent, empty if no timestamp follows it."""
        digits = F.regexp_extract(file_name, rf"{feed.prefix}_([0-9]{{14}})\.csv", 1)
        return F.when(file_name.contains(feed.prefix), digits).alias(feed.name)

    return (
        listing.select(
            path,
            *alias_columns(
                zone_name=zone_name, file_name=F.substring_index(path, "/", -1)
            ),
        )
        .filter("zone_name IS NOT NULL")
        .unpivot(
            ["file_path", "zone_name", "file_name"],
            list(map(extract_timestamp_digits, FEEDS)),
            "source_name",
            "digits",
        )
        .filter("digits IS NOT NULL")
        .withColumn("file_ts", file_stamp(F.col("digits")))
    )
