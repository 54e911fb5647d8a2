"""Line-by-line ingestion of chunks landed by other systems, so every value is traceable to its file and line."""

from pyspark.sql import DataFrame

from assaylake.operators import csv_lines
from assaylake.schemas import MALFORMED_LINES
from assaylake.sources.lake import Lake
from assaylake.sources.lines import read_lines
from assaylake.sources.monthly import well_sized


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw text of the non-header lines that could not be split into fields."""
    return well_sized(
        parsed.filter("malformed AND line_no > 1").select(*MALFORMED_LINES.names)
    )


def read_landed_events(lake: Lake, line_break: str | None = None) -> DataFrame:
    """Parse every non-header line into the ``parsed_lines`` table in one pass and return the typed rows.

    The raw text of malformed lines is also written to Quarantine.
    """
    deliveries = lake.bronze.deliveries()
    table = lake.parsed_lines
    for batch_index, (lines, headers) in enumerate(
        read_lines(lake, deliveries, line_break)
    ):
        events = csv_lines.parse_events(lines.filter("line_no > 1"), headers)
        table.append(events) if batch_index else table.replace(events, deliveries)
    parsed = table.read(deliveries)
    lake.malformed_lines.replace(malformed_lines(parsed), deliveries)
    return parsed.selectExpr("* EXCEPT (extras, line_text)", "extras")
