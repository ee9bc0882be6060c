"""Saved chart responses, one row per poll, in Parquet or JSON Lines files."""

from pyspark.sql import DataFrame

from chartstate.sources.files import Location, stream_files

PAGE_SCHEMA = "page_id bigint, chart_id bigint, region string, fetched_at timestamp, status int, body string"
PAGE_FORMATS = ("parquet", "json")


def read_chart_pages(location: Location, file_format: str = "parquet") -> DataFrame:
    """Read all pages in a file or directory. Malformed JSON lines yield rows with a null status."""
    return location.spark.read.load(
        location.path, file_format, PAGE_SCHEMA, timeZone="UTC"
    )


def stream_chart_pages(location: Location, file_format: str = "parquet") -> DataFrame:
    """Stream pages from a directory as files arrive."""
    return stream_files(location, file_format, PAGE_SCHEMA, timeZone="UTC")


def save_chart_pages(
    pages_df: DataFrame, location: Location, file_format: str = "parquet"
) -> None:
    """Append pages to a directory.

    The timestamp format is explicit because the JSON default drops ``fetched_at`` microseconds.
    """
    pages_df.write.save(
        location.path,
        file_format,
        mode="append",
        timeZone="UTC",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    )
