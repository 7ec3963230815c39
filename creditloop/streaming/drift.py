"""Keep the drift report current as prediction-log rows stream in.

Baseline edges and baseline bin counts are fixed inputs, computed once in
batch.  The stream reduces each log row to (feature, bin) counts with a
broadcast join to the edges; the running state is features x (bins + 1)
counters, so it needs no watermark and late rows simply count by their ``ts``.
After every micro-batch the full PSI report is recomputed from the counters
and published (overwritten) at the report path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditloop.config import DRIFT_THRESHOLD, PSI_BUCKETS, RISK_SPEC, FeatureSpec
from creditloop.functions.timeutil import utc_midnight
from creditloop.operators.features import to_long, value_counts
from creditloop.operators.psi import assign_bins, bin_counts, edge_arrays, split_totals
from creditloop.operators.quantiles import exact_edges
from creditloop.plans.drift import _psi_grid, feature_groups, flatten_log
from creditloop.operators.psi import psi_from_bins
from creditloop.session import materialize
from creditloop.streaming.scoring import file_stream

LOG_SCHEMA = (
    "log_id long, request_id string, ts timestamp, model_version string, probability double, "
    "features string, endpoint string"
)


def start_drift_stream(
    spark: SparkSession,
    history: DataFrame,
    log_source: str,
    cutoff: dt.date,
    report_path: str,
    checkpoint: str,
    spec: FeatureSpec = RISK_SPEC,
    threshold: float = DRIFT_THRESHOLD,
    buckets: int = PSI_BUCKETS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    base_long = to_long(history.where(F.col(spec.time) <= F.lit(cutoff)).select(*spec.features), spec.features)
    base_counts = materialize(value_counts(base_long))
    arrays = materialize(edge_arrays(exact_edges(base_counts)))
    base_bins, base_tot = bin_counts(base_counts, arrays)
    base_bins, base_tot = materialize(base_bins), materialize(base_tot)
    groups = feature_groups(spark, spec.features)

    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    log = file_stream(reader, spark, log_source).where(F.col("ts") >= utc_midnight(F.lit(cutoff)))
    long = to_long(flatten_log(log, spec.features), spec.features)
    tagged = assign_bins(long.join(F.broadcast(arrays), ["position", "feature"]), buckets)
    counters = tagged.groupBy("position", "feature", "bin").agg(F.count(F.lit(1)).alias("rows"), F.count("value").alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        state = batch.persist()
        cur_bins, cur_tot = split_totals(state, ["position", "feature"])
        grid = _psi_grid(groups, base_bins, base_tot, cur_bins, cur_tot, [], [], buckets)
        oor = grid.groupBy("position", "feature").agg(F.max("n_out_of_range").alias("n_out_of_range"))
        psi = psi_from_bins(grid, ["position", "feature"], buckets=buckets).join(oor, ["position", "feature"])
        report = psi.select(
            F.col("position").cast("int"),
            "feature",
            "psi",
            (F.col("psi") > F.lit(threshold)).alias("drifted"),
            F.col("nb_total").cast("long").alias("n_baseline"),
            F.col("nc_total").cast("long").alias("n_current"),
            F.col("n_out_of_range").cast("long"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        report.coalesce(1).write.mode("overwrite").parquet(report_path)
        state.unpersist()

    writer = (
        counters.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    return spark.read.parquet(report_path).drop("batch_id")
