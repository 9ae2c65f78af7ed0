"""Pack individual report files into a Parquet table, which is much cheaper to list and scan."""

from pyspark.sql import SparkSession

from pipmill.folders import Folder
from pipmill.sources.files import fetch_loose
from pipmill.sources.listing import list_loose_files
from pipmill.sources.reports import with_charset
from pipmill.sources.tables import read_with_schema


def pack_reports(
    spark: SparkSession, folder: str, table: str, charset: str | None = None
) -> None:
    """Append the file versions under ``folder`` that are not already in ``table``."""
    files = list_loose_files(spark, folder)
    if Folder(spark, table).names():
        files = files.join(
            read_with_schema(spark, table, "report_files"), "file_id", "left_anti"
        )
    with_charset(fetch_loose(files, folder), charset).write.mode("append").parquet(
        table
    )
