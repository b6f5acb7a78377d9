"""Queries that archive landing files and validate them before ingestion."""

from pyspark.sql import DataFrame, SparkSession

from stratamart.frames import union_all
from stratamart.plans.archival import (
    build_archival_manifest,
    archive_files,
    check_landing,
)
from stratamart.plans.bronze import NEWEST
from stratamart.quality import deliveries
from stratamart.queries.sandbox import RUN_DATE, open_sandbox
from stratamart.sources.extract import Extract
from stratamart.sources.feeds import FEEDS, PRODUCTS, SALES
from stratamart.sources.headers import infer_schemas, read_by_header
from stratamart.sources.landing import read_deliveries, list_pending_deliveries
from stratamart.sources.lines import (
    REJECTED_LINES_SCHEMA,
    filter_data_lines,
    collect_file_names,
    filter_delivery_lines,
    parse_lines,
)


def landing_archival(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archival manifest for the extract's file listing: retained files and destinations of older ones."""
    return archive_files(
        open_sandbox(spark, folder),
        Extract(spark, folder)["landing_files"],
        dry_run=True,
    )


def landing_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Count files per zone and source before and after archival; a check fails if more than one remains."""
    manifest = build_archival_manifest(Extract(spark, folder)["landing_files"])
    return check_landing(open_sandbox(spark, folder), manifest).results


def landed_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the invalid lines of all pending deliveries and return them with their rejection reasons."""
    quarantine = open_sandbox(spark, folder).table(
        "quarantine/landed_lines", REJECTED_LINES_SCHEMA
    )
    quarantine.replace(
        deliveries.find_rejected_lines(Extract(spark, folder)["landed_lines"])
    )
    return quarantine.read()


def landed_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of each landed file to expose schema drift between deliveries."""
    return infer_schemas(Extract(spark, folder)["landed_lines"])


def products_read_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """Read all product deliveries into one table by header name, allowing different columns and column orders."""
    lines = Extract(spark, folder)["landed_lines"]
    return read_by_header(
        filter_delivery_lines(lines, PRODUCTS.deliveries(collect_file_names(lines))),
        PRODUCTS,
    )


def delivery_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute line counts, quantities and date ranges per sales file, to reconcile with the source's totals."""
    landing = open_sandbox(spark, folder, feeds=[SALES]).landing
    pending = list_pending_deliveries(landing, SALES)
    return deliveries.compute_sales_control_totals(
        read_deliveries(landing, SALES, pending), pending
    )


def delivery_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the date ranges in the past year in which a source delivered no files."""
    year_ago = RUN_DATE.replace(year=RUN_DATE.year - 1)
    return deliveries.find_delivery_gaps(
        Extract(spark, folder)["landing_files"], year_ago, RUN_DATE
    )


def merge_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate merge keys in the latest deliveries. A strict Bronze load rejects those marked ambiguous."""
    extract = Extract(spark, folder)
    names = collect_file_names(extract["landed_lines"])
    lines = filter_data_lines(extract["landed_lines"])
    latest = {
        feed: parse_lines(
            filter_delivery_lines(lines, feed.deliveries(names)[NEWEST]), feed
        )
        for feed in FEEDS
    }
    return union_all(
        deliveries.find_merge_conflicts(latest[feed], extract[feed.table], feed)
        for feed in FEEDS
    )
