"""Daily drift checks that read only what is new.

The ledger of a model keeps the bins of its training data and, for every file of the dated
prediction log, the number of rows per day, feature and bin.  A daily run counts the files
that came since the last one, late rows included, and reaches its verdict from the counts.
A file that a repeated delivery replaced no longer counts.  A promotion changes the
baseline, so every model version has a ledger of its own.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloop.config import DRIFT_MIN_ROWS, DRIFT_THRESHOLD, RISK_SPEC, FeatureSpec
from creditloop.plans.drift import baseline_bins, daily_counts, daily_verdicts, recent_log
from creditloop.sources.sinks import LOG_DATE, path_exists, read_stored_log

#: The part of a log file's path that tells it from the log's other files.
_FILE = rf"{LOG_DATE}=.*$"


class DriftLedger:
    def __init__(self, spark: SparkSession, root: str, cutoff: dt.date, spec: FeatureSpec = RISK_SPEC):
        self.spark = spark
        self.root = root
        self.cutoff = cutoff
        self.spec = spec

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")

    def start(self, history: DataFrame) -> None:
        """Keep the edges and bins of the training rows up to the cutoff."""
        for name, table in zip(("edges", "bins", "totals"), baseline_bins(history, self.cutoff, self.spec)):
            table.write.mode("overwrite").parquet(f"{self.root}/{name}")

    def _files(self, log: DataFrame) -> DataFrame:
        """The log's files of the days since the cutoff."""
        found = self.spark.createDataFrame([(path,) for path in log.inputFiles()], "path string")
        since = F.to_date(F.regexp_extract("path", rf"{LOG_DATE}=([0-9-]+)", 1)) >= F.lit(self.cutoff)
        return found.where(since).select("path", F.regexp_extract("path", _FILE, 0).alias("file"))

    def take_in(self, log_path: str, schema: str) -> int:
        """Count the log files that the ledger doesn't hold yet, and return how many there were."""
        log = read_stored_log(self.spark, log_path, schema)
        files = self._files(log)
        if path_exists(self.spark, f"{self.root}/counts"):
            files = files.join(self._read("counts").select("file").distinct(), "file", "left_anti")
        new = [unquote(r["path"]) for r in files.select("path").collect()]
        if new:
            reader = self.spark.read.schema(log.schema).option("basePath", log_path)
            rows = recent_log(reader.parquet(*new), self.cutoff).withColumn("file", F.regexp_extract("_metadata.file_path", _FILE, 0))
            daily_counts(rows, self._read("edges"), ("file", "day"), self.spec).write.mode("append").parquet(f"{self.root}/counts")
        return len(new)

    def verdicts(self, log_path: str, schema: str, threshold: float = DRIFT_THRESHOLD, min_rows: int = DRIFT_MIN_ROWS) -> DataFrame:
        """The verdict of every day since the cutoff, from the counts of the files that the log has now."""
        present = self._files(read_stored_log(self.spark, log_path, schema)).select("file")
        # A run that was repeated after a failure may have counted a file twice, with the same result.
        counts = self._read("counts").dropDuplicates(["file", "day", "position", "bin"]).join(present, "file", "left_semi")
        per_day = counts.groupBy("day", "position", "feature", "bin").agg(F.sum("rows").alias("rows"), F.sum("n").alias("n"))
        return daily_verdicts(per_day, (self._read("bins"), self._read("totals")), self.cutoff, self.spec, threshold, min_rows)
