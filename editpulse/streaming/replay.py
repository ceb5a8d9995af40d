"""Bronze history packed into few files, which streams replay quickly.

A packed file holds many whole bronze files, and its records name theirs. Jobs
that judge lateness still do so bronze file by bronze file (see clock.py).
"""

from pyspark.sql import DataFrame

from editpulse.sources import bronze


def write_packed(change_events: DataFrame, path: str, files: int) -> None:
    """Appends change events to the folder as JSON lines, in at most so many
    files of consecutive whole bronze files each.

    A stream must read them in the order of their part numbers.
    """
    records = bronze.bronze_records(change_events.repartitionByRange(files, "bronze_file"), full=True, extra=["bronze_file"])
    bronze.to_json_lines(records).write.mode("append").text(path)
