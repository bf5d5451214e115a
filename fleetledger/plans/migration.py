"""Jobs that take over the data of older installations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.migration import dumped_history
from ..sources.dump import block_rows, field
from ..sources.runs import run_folder, write_table
from ..sources.tables import Tables


def import_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Verdict and typed values of every history line in the dumps.

    Writes to ``out`` (a new folder; by default one for this run) ``lines``, all of them with their
    verdicts, ``capability_history``, the sound rows, and ``rejected``, the others as they were.
    """
    out = out or run_folder(spark, "import-history")
    lines = write_table(dumped_history(Tables(spark, root).dump_lines), out, "lines")
    write_table(lines.filter("problem is null").drop("line_no", "problem", "line"), out, "capability_history")
    lines.filter("problem is not null").select("line").write.text(f"{out}/rejected")
    return lines.drop("line")


def load_dump(spark: SparkSession, root: str) -> DataFrame:
    """Device types of every older installation, as its dump has them."""
    rows = block_rows(Tables(spark, root).dump_lines, "device_types")
    types = {"id": "bigint", "created_at": "timestamp_ntz"}
    names = ("id", "type_code", "name", "description", "icon", "created_at")
    return rows.select("line_no", *[field(n).try_cast(types.get(n, "string")).alias(n) for n in names])
