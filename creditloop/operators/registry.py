"""A model registry kept as append-only tables on shared storage.

Layout under one root folder::

    runs/            one row per training run (Parquet, appended)
    alias_events/    every alias change with an increasing seq (Parquet, appended)
    models/<name>/v<version>/pipeline   the fitted PipelineModel
    models/<name>/v<version>/importance  splits and average gain of each feature
    models/<name>/v<version>/meta       signature, cutoff and run id (JSON)

The registry has a single writer.  A promotion saves the model first and
appends the alias events last, in one write, so a reader never sees an alias
that names a missing model.  Version folders are never overwritten.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloop.config import DEPRECATED, PRODUCTION
from creditloop.operators.registry_views import current_aliases, latest_versions
from creditloop.operators.training import Bundle
from creditloop.operators.trees import feature_gains, read_nodes

RUNS_SCHEMA = (
    "run_id string, model_name string, cutoff date, params string, train_size long, test_size long, "
    "positive_class_ratio_train double, positive_class_ratio_test double, average_precision double, "
    "production_average_precision double, comparison_result string, p_value double, "
    "stat_significance boolean, status string, version int"
)
EVENTS_SCHEMA = "model_name string, alias string, version int, seq long, set_at timestamp, action string"
RUN_COLUMNS = [c.split()[0] for c in RUNS_SCHEMA.split(", ")]


class Registry:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    # -- paths
    def _path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def model_dir(self, model_name: str, version: int) -> str:
        return self._path("models", model_name, f"v{int(version)}")

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf).exists(p)

    # -- tables
    def runs(self) -> DataFrame:
        path = self._path("runs")
        if self._exists(path):
            return self.spark.read.schema(RUNS_SCHEMA).parquet(path)
        return self.spark.createDataFrame([], RUNS_SCHEMA)

    def events(self) -> DataFrame:
        path = self._path("alias_events")
        if self._exists(path):
            return self.spark.read.schema(EVENTS_SCHEMA).parquet(path)
        return self.spark.createDataFrame([], EVENTS_SCHEMA)

    def seed(self, runs: DataFrame, events: DataFrame) -> None:
        """Start from an existing history (copied, never modified in place)."""
        runs.select(*RUN_COLUMNS).write.mode("append").parquet(self._path("runs"))
        events.select(*[c.split()[0] for c in EVENTS_SCHEMA.split(", ")]).write.mode("append").parquet(
            self._path("alias_events")
        )

    def append_run(self, record: dict) -> DataFrame:
        row = self.spark.createDataFrame([tuple(record.get(c) for c in RUN_COLUMNS)], RUNS_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self._path("runs"))
        return row

    # -- state
    def production_version(self, model_name: str) -> int | None:
        r = (
            current_aliases(self.events())
            .where((F.col("model_name") == model_name) & (F.col("alias") == PRODUCTION))
            .select("version")
            .first()
        )
        return None if r is None else int(r[0])

    def latest_version(self, model_name: str) -> int:
        r = latest_versions(self.runs(), self.events()).where(F.col("model_name") == model_name).first()
        return 0 if r is None or r["latest_version"] is None else int(r["latest_version"])

    def run_of_version(self, model_name: str, version: int):
        return (
            self.runs()
            .where((F.col("model_name") == model_name) & (F.col("version") == int(version)))
            .orderBy("run_id")
            .first()
        )

    # -- models
    def has_model(self, model_name: str, version: int) -> bool:
        return self._exists(os.path.join(self.model_dir(model_name, version), "meta"))

    def save_model(self, model_name: str, version: int, bundle: Bundle) -> str:
        path = self.model_dir(model_name, version)
        if self._exists(path):
            raise FileExistsError(f"{model_name} version {version} is already registered at {path}")
        bundle.model.write().save(os.path.join(path, "pipeline"))
        gains = feature_gains(self.nodes(model_name, version), bundle.features)
        gains.coalesce(1).write.parquet(os.path.join(path, "importance"))
        meta = json.dumps(
            {
                "model_name": model_name,
                "version": int(version),
                "features": list(bundle.features),
                "type": "float",
                "cutoff": bundle.cutoff,
                "run_id": bundle.run_id,
            }
        )
        self.spark.createDataFrame([(meta,)], "value string").coalesce(1).write.text(os.path.join(path, "meta"))
        return path

    def nodes(self, model_name: str, version: int) -> DataFrame:
        """The nodes of a version's trees."""
        return read_nodes(self.spark, os.path.join(self.model_dir(model_name, version), "pipeline"))

    def importance(self, model_name: str, version: int) -> DataFrame:
        """The importances saved with a version."""
        return self.spark.read.parquet(os.path.join(self.model_dir(model_name, version), "importance"))

    def load_model(self, model_name: str, version: int) -> Bundle:
        path = self.model_dir(model_name, version)
        meta = json.loads(self.spark.read.text(os.path.join(path, "meta")).first()[0])
        model = PipelineModel.load(os.path.join(path, "pipeline"))
        return Bundle(model, tuple(meta["features"]), int(meta["version"]), meta["cutoff"], meta["run_id"])

    def load_production(self, model_name: str) -> Bundle | None:
        v = self.production_version(model_name)
        return None if v is None else self.load_model(model_name, v)

    # -- promotion
    def promote(self, model_name: str, version: int, when: dt.datetime | None = None) -> None:
        """Deprecate the current production version and point production at ``version``."""
        if not self.has_model(model_name, version):
            raise FileNotFoundError(f"{model_name} version {version} has no saved model")
        old = self.production_version(model_name)
        ev = self.events()
        top = ev.agg(F.max("seq")).first()[0]
        seq = int(top or 0)
        when = when or dt.datetime.now(dt.timezone.utc)
        rows = []
        if old is not None and old != version:
            rows.append((model_name, DEPRECATED, old, seq + 1, when, "set"))
            rows.append((model_name, PRODUCTION, old, seq + 2, when, "delete"))
            seq += 2
        rows.append((model_name, PRODUCTION, int(version), seq + 1, when, "set"))
        self.spark.createDataFrame(rows, EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(
            self._path("alias_events")
        )
