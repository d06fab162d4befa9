"""File exports for downstream consumers. Each export supersedes the previous one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tenorline import schemas
from tenorline.sources.snapshots import Snapshots

LINE_FILE = schemas.struct(value=schemas.STRING)

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_json(
    df: DataFrame, path: str, columns: Sequence[str] | None = None
) -> Snapshots:
    """Write ``df`` as JSON Lines, optionally selecting only ``columns``. Sorted input keeps its order."""
    output_df = df.select(list(columns)) if columns else df
    snapshots = Snapshots(
        df.sparkSession, path, output_df.schema, "json", _JSON_OPTIONS
    )
    snapshots.publish(output_df)
    return snapshots


def export_lines(lines_df: DataFrame, path: str) -> Snapshots:
    """Write each row's ``value`` as one line of UTF-8 text for the consumer to read."""
    snapshots = Snapshots(lines_df.sparkSession, path, LINE_FILE, "text")
    snapshots.publish(lines_df)
    return snapshots
