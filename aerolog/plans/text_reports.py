"""All text reports and exports from text files, with the files parsed once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.plans import headline
from aerolog.plans.workspace import fresh_path, path_exists
from aerolog.sources.tables import TextFiles

#: The jobs that write text, with the inputs that each reads.
TEXT_JOBS = {
    "delayed_flights_export": ("flights",),
    "monthly_punctuality_report": ("flights",),
    "carrier_distance_mix_report": ("flights",),
    "distance_band_lateness_report": ("flights",),
    "carrier_disruption_report": ("flights", "carriers"),
    "airport_delay_report_labelled": ("flights", "airports"),
    "airport_delay_report_plain": ("flights", "airports"),
    "line_count_export": ("text_lines",),
}


def reports_from_text_files(spark: SparkSession, files: TextFiles, out: str | None = None, jobs: tuple[str, ...] = tuple(TEXT_JOBS)) -> DataFrame:
    """Run the text jobs on text files; each leaves its ``lines`` and ``rejects`` in ``out/<job>``.

    The files are parsed once into tables, which all jobs read.  Nothing is
    written if the folder of any job is already there.  Returns every written
    ``line`` with its ``job``.
    """
    out = out or fresh_path(spark, "text_reports")
    for job in jobs:
        if path_exists(spark, f"{out}/{job}"):
            raise FileExistsError(f"{out}/{job}")
    parsed = fresh_path(spark, "parsed_text_files")
    for name in sorted({name for job in jobs for name in TEXT_JOBS[job]}):
        files.read(spark, name).write.mode("errorifexists").parquet(f"{parsed}/{name}.parquet")
    written = []
    for job in jobs:
        getattr(headline, job)(spark, parsed, out=f"{out}/{job}")
        lines = spark.read.option("lineSep", "\n").schema("line string").text(f"{out}/{job}/lines")
        written.append(lines.select(F.lit(job).alias("job"), "line"))
    return reduce(DataFrame.unionByName, written)
