"""Publish the JSON reports and the chart feed.

``<output>/current.json`` is a pointer file at a stable path. It holds the relative path to the
folder of the latest complete run, where every ``part-*.json`` file is plain JSON Lines::

    {"folder": "reports/00000007.snapshot", "files": ["part-00000-....json", ...]}
"""

import json
from datetime import date, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from repotide.plans.metrics import report
from repotide.plans.metrics.table import INPUT_TABLES
from repotide.sources import files
from repotide.sources.store import MissingTableError, Store
from repotide.sources.table import Table

POINTER_FILE = "current.json"


def reports_table(spark: SparkSession, output: str) -> Table:
    """Return an output folder's reports table (JSON Lines, one document per repository)."""
    return Table(spark, f"{output}/reports", report.REPORT_SCHEMA, file_format="json")


def chart_feed_table(spark: SparkSession, output: str) -> Table:
    """Return an output folder's chart feed table."""
    return Table(spark, f"{output}/chart_feed", report.FEED_SCHEMA)


def write_report_json(
    store: Store, output: str, start: date, run_time: datetime, tag: str | None = None
) -> Table:
    """Rebuild the reports from the full history. Existing reports stay readable until replaced."""
    store.require(*INPUT_TABLES)
    reports = reports_table(store.spark, output)
    if not reports.has(tag):
        reports.replace(report.report_document(store, start, run_time), tag)
    [folder] = reports.current_folders()
    part_files = [
        path.rpartition("/")[2]
        for path in files.matching(store.spark, f"{folder}/part-*")
    ]
    pointer = {"folder": folder.removeprefix(f"{output}/"), "files": part_files}
    files.write_text_atomically(
        store.spark, f"{output}/{POINTER_FILE}", json.dumps(pointer)
    )
    return reports


def read_current_reports(spark: SparkSession, output: str) -> DataFrame:
    """Read the current reports through the pointer file, as an external consumer would."""
    pointer_json = files.read_text(spark, f"{output}/{POINTER_FILE}")
    if pointer_json is None:
        raise MissingTableError(f"no report has been published in {output}")
    reader = spark.read.schema(report.REPORT_SCHEMA).option("mode", "FAILFAST")
    return reader.json(f"{output}/{json.loads(pointer_json)['folder']}")


def repository_output_path(output: str, full_name: str) -> str:
    """Return the output folder for a repository that is published separately."""
    return f"{output}/repositories/{quote(full_name, safe='').replace('.', '%2E')}"


def write_chart_feed(spark: SparkSession, output: str, tag: str | None = None) -> Table:
    """Rebuild the chart feed from the published reports to keep the two consistent."""
    reports = reports_table(spark, output)
    feed = chart_feed_table(spark, output)
    if not reports.exists():
        raise MissingTableError(f"no report has been published in {output}")
    feed.replace(
        report.chart_series(report.explode_report_documents(reports.read())), tag
    )
    return feed
