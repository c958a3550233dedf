"""The curated table and the reject log, published together or not at all.

Both tables live under one root. Each published batch is written by a single Spark job into a
staging folder, partitioned by ``outcome`` (``curated`` or ``rejected``) and the day of the reading, and the finished folder is
renamed to ``batch=<id>`` under the root. Readers list the root, so a batch becomes visible in both
tables at the same moment, and a failed job leaves only an ignored ``_staging`` folder behind. A
batch id that already exists is not written again, which makes re-running a batch (or replaying a
streaming micro-batch) a no-op. Rename is atomic on HDFS and local file systems; object stores need a
transactional table format instead.

Existing tables can be attached. They stay as they are: ``init_tables`` stores their rows once as a batch of their
own, laid out by day like any other, so that no later load has to read an attached table again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.schemas import CURATED_SCHEMA, REJECTS_SCHEMA
from wakeline.session import discard, materialize
from wakeline.sources.feed import read_curated, read_rejects

# One row layout for both outcomes; each table reads its own columns.
BATCH_SCHEMA = T.StructType(
    [
        T.StructField("ship_name", T.StringType()),
        T.StructField("time_ts", T.TimestampNTZType()),
        T.StructField("raw_time", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("sog", T.DoubleType()),
        T.StructField("cog", T.DoubleType()),
        T.StructField("rot", T.DoubleType()),
        T.StructField("acceleration", T.DoubleType()),
        T.StructField("distance_traveled", T.DoubleType()),
        T.StructField("dq_reason", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)
_PARTS = [T.StructField("outcome", T.StringType()), T.StructField("day", T.DateType())]
_STAGED_SCHEMA = T.StructType(BATCH_SCHEMA.fields + _PARTS)
_READ_SCHEMA = T.StructType(BATCH_SCHEMA.fields + [T.StructField("batch", T.StringType()), *_PARTS])
_NO_DAY = "day=__HIVE_DEFAULT_PARTITION__"

RUN_LOG_SCHEMA = "run int, source string, target string, stage string, rows bigint"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


class TrackStore:
    """Curated positions and reject log under ``root``, optionally on top of existing tables."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed_curated: str | None = None,
        seed_rejects: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_curated = seed_curated
        self.seed_rejects = seed_rejects

    # -- layout -----------------------------------------------------------------------------------
    def _exists(self, path: str) -> bool:
        fs, p, _ = _fs(self.spark, path)
        return bool(fs.exists(p))

    def init_tables(self) -> DataFrame:
        """Makes both tables exist with their fixed schemas; existing rows are kept; safe to repeat.

        Attached tables are taken over at the first call. Returns one row per table with its row count afterwards.
        """
        fs, p, _ = _fs(self.spark, self.root)
        if not fs.exists(p):
            fs.mkdirs(p)
            for outcome in ("curated", "rejected"):
                self.spark.createDataFrame([], BATCH_SCHEMA).write.parquet(f"{self.root}/batch={CREATED}/outcome={outcome}/{_NO_DAY}")
        curated, rejects = self._attached()
        if curated is not None or rejects is not None:
            none = self.spark.createDataFrame
            self.publish(none([], CURATED_SCHEMA) if curated is None else curated, none([], REJECTS_SCHEMA) if rejects is None else rejects, ATTACHED)
        curated_rows = self.curated().groupBy().count().select(F.lit("curated_positions").alias("table_name"), F.col("count").alias("row_count"))
        reject_rows = self.rejects().groupBy().count().select(F.lit("position_rejects").alias("table_name"), F.col("count").alias("row_count"))
        return curated_rows.unionByName(reject_rows)

    def _batches(self) -> DataFrame:
        if not self._exists(self.root):
            return self.spark.createDataFrame([], _READ_SCHEMA)
        return self.spark.read.schema(_READ_SCHEMA).parquet(self.root)

    def _attached(self) -> tuple[DataFrame | None, DataFrame | None]:
        """The attached curated table and reject log as far as they are not stored as a batch yet."""
        if not (self.seed_curated or self.seed_rejects) or self.has_batch(ATTACHED):
            return None, None
        curated = read_curated(self.spark, self.seed_curated) if self.seed_curated else None
        return curated, read_rejects(self.spark, self.seed_rejects) if self.seed_rejects else None

    # -- tables -----------------------------------------------------------------------------------
    def days(self) -> list[dt.date]:
        """Days for which published batches hold curated rows, from the folder names."""
        fs, pattern, _ = _fs(self.spark, f"{self.root}/batch=*/outcome=curated/day=[0-9]*")
        names = {st.getPath().getName() for st in fs.globStatus(pattern) or []}
        return sorted(dt.date.fromisoformat(n.removeprefix("day=")) for n in names)

    def curated(self, batch_id: str | None = None, days: list[dt.date] | None = None, with_day: bool = False) -> DataFrame:
        """The curated table: every published batch's accepted rows, those of an attached table included.

        With ``batch_id`` only the rows that batch inserted. With ``days`` only those days are read.
        ``with_day`` adds the column ``day``.
        """
        batches = self._batches()
        if days is not None:
            batches = batches.filter(F.col("day").isin(days))
        if batch_id is not None:
            batches = batches.filter(F.col("batch") == batch_id)
        rows = (
            batches
            .filter(F.col("outcome") == "curated")
            .select(*[F.col("loaded_at" if f.name == "elt_published_at" else f.name).alias(f.name) for f in CURATED_SCHEMA.fields])
        )
        attached, _ = self._attached()
        if attached is not None and batch_id is None:
            rows = attached.unionByName(rows)
        return rows.withColumn("day", F.to_date("time_ts")) if with_day else rows

    def rejects(self, batch_id: str | None = None) -> DataFrame:
        """The reject log: every published batch's rejected rows, those of an attached log included.

        With ``batch_id`` only the rows that batch appended.
        """
        batches = self._batches()
        if batch_id is not None:
            batches = batches.filter(F.col("batch") == batch_id)
        rows = (
            batches
            .filter(F.col("outcome") == "rejected")
            .select(*[F.col("loaded_at" if f.name == "elt_rejected_at" else f.name).alias(f.name) for f in REJECTS_SCHEMA.fields])
        )
        _, attached = self._attached()
        if attached is not None and batch_id is None:
            rows = attached.unionByName(rows)
        return rows

    def is_empty(self) -> bool:
        """True when neither table has a row source yet (no seeds and no published batch)."""
        if self.seed_curated or self.seed_rejects:
            return False
        if not self._exists(self.root):
            return True
        fs, p, _ = _fs(self.spark, self.root)
        return not any(st.getPath().getName().startswith("batch=") and st.getPath().getName() != f"batch={CREATED}" for st in fs.listStatus(p))

    def lookback(self) -> DataFrame:
        """Latest published reading per vessel: ship_name, time (epoch seconds), lat, lon, sog, cog.

        Read from the per-batch latest rows, one row per vessel and batch, instead of a scan of the
        whole curated table.
        """
        from wakeline.operators.incremental import latest_per_key

        return latest_per_key(self._latest_rows())

    def latest_positions(self) -> DataFrame:
        """Latest published reading per vessel as the curated table holds it (``time_ts`` and the measures)."""
        measures = ["time_ts", "lat", "lon", "sog", "cog"]
        last = self._latest_rows().groupBy("ship_name").agg(F.max_by(F.struct(*measures), "time_ts").alias("_last"))
        return last.select("ship_name", "_last.*")

    def _latest_rows(self) -> DataFrame:
        rows = self._batches().filter(F.col("outcome") == "lookback").select("ship_name", "time_ts", "lat", "lon", "sog", "cog")
        attached, _ = self._attached()
        return rows if attached is None else rows.unionByName(attached.select(rows.columns))

    # -- run log ----------------------------------------------------------------------------------
    def log_run(self, source: str, stages: dict[str, int]) -> None:
        """Adds one run's row count per stage to the run log; earlier runs stay."""
        run = (self.run_log().agg(F.max("run")).first()[0] or 0) + 1
        rows = [(run, source, self.root, stage, n) for stage, n in stages.items()]
        self.spark.createDataFrame(rows, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_log/runs")

    def run_log(self) -> DataFrame:
        """Rows per run and stage: run (from 1), source, target, stage, rows."""
        path = f"{self.root}/_log/runs"
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(path) if self._exists(path) else self.spark.createDataFrame([], RUN_LOG_SCHEMA)

    def has_batch(self, batch_id: str) -> bool:
        return self._exists(f"{self.root}/batch={batch_id}")

    # -- publishing -------------------------------------------------------------------------------
    def publish(self, curated_rows: DataFrame, reject_rows: DataFrame, batch_id: str) -> dict[str, int]:
        """Writes accepted and rejected rows in one job and makes them visible together.

        ``curated_rows`` has the curated columns, ``reject_rows`` the reject-log columns. Returns the
        numbers of rows written to each table. A batch id that is already published is skipped.
        """
        final = f"{self.root}/batch={batch_id}"
        if self._exists(final):
            return {"inserted_rows": 0, "rejected_rows": 0, "skipped": 1}
        staging = f"{self.root}/_staging/{batch_id}-{uuid.uuid4().hex[:8]}"
        accepted = _to_batch_layout(curated_rows, "elt_published_at").withColumn("outcome", F.lit("curated"))
        rejected = _to_batch_layout(reject_rows, "elt_rejected_at").withColumn("outcome", F.lit("rejected"))
        # Gathering days before the write keeps the number of files small; Spark splits days that are too large.
        both = accepted.unionByName(rejected).withColumn("day", F.to_date("time_ts")).hint("rebalance", "outcome", "day")
        both.sortWithinPartitions("outcome", "day", "time_ts", "raw_time").write.partitionBy("outcome", "day").parquet(staging)
        staged = self.spark.read.schema(_STAGED_SCHEMA).parquet(staging)
        counts = {r["outcome"]: int(r["count"]) for r in staged.groupBy("outcome").count().collect()}
        if counts.get("curated"):
            # The batch's latest reading per vessel, so later runs need not scan the table for it.
            published = staged.filter(F.col("outcome") == "curated")
            # Stored first, these few rows are known to be few, and the batch is not shuffled to be joined with them.
            newest = materialize(_newest_times(published), "newest")
            _latest_batch_rows(published, newest).write.parquet(f"{staging}/outcome=lookback/{_NO_DAY}")
            discard(newest)
        fs, src, jvm = _fs(self.spark, staging)
        dst = jvm.org.apache.hadoop.fs.Path(final)
        if not fs.rename(src, dst):
            raise RuntimeError(f"could not publish batch {batch_id}: rename of {staging} failed")
        return {"inserted_rows": counts.get("curated", 0), "rejected_rows": counts.get("rejected", 0), "skipped": 0}


ATTACHED = "attached"
CREATED = "created"


def _to_batch_layout(rows: DataFrame, loaded_at: str) -> DataFrame:
    """Rows of either table in the shared batch layout; ``loaded_at`` names the table's load time."""
    return rows.select(
        *[
            (F.col(loaded_at) if f.name == "loaded_at" else F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in BATCH_SCHEMA.fields
        ]
    )


def _newest_times(rows: DataFrame) -> DataFrame:
    """The greatest time_ts per vessel."""
    return rows.groupBy(F.col("ship_name").alias("_vessel")).agg(F.max("time_ts").alias("_newest"))


def _latest_batch_rows(rows: DataFrame, newest: DataFrame | None = None) -> DataFrame:
    """The row with the greatest time_ts per vessel, in the batch layout.

    The greatest times (``newest``, if they are known) are found first, so that only the rows that have them are grouped as a whole.
    """
    cols = [f.name for f in BATCH_SCHEMA.fields]
    newest = _newest_times(rows) if newest is None else newest
    rows = rows.join(newest, F.col("ship_name").eqNullSafe(F.col("_vessel")) & (F.col("time_ts") == F.col("_newest")), "left_semi")
    last = F.max_by(F.struct(*cols), "time_ts").alias("_last")
    return rows.groupBy("ship_name").agg(last).select(*[F.col(f"_last.{c}").alias(c) for c in cols])


def publish_batch(store: TrackStore, curated_rows: DataFrame, reject_rows: DataFrame, batch_id: str) -> dict[str, int]:
    """Publishes accepted and rejected rows of one run together or not at all (see ``TrackStore.publish``)."""
    return store.publish(curated_rows, reject_rows, batch_id)


def append_rejects(store: TrackStore, reject_rows: DataFrame, batch_id: str) -> dict[str, int]:
    """Appends reject-log rows (``time`` already renamed to ``raw_time`` and stamped) as one batch."""
    empty = store.spark.createDataFrame([], CURATED_SCHEMA)
    return store.publish(empty, reject_rows, batch_id)


def append_new_positions(store: TrackStore, curated_rows: DataFrame, batch_id: str) -> dict[str, int]:
    """Appends curated rows whose (ship_name, time_ts) key is not in the table yet; never updates.

    Keys are made unique first by a grouped ``min`` over the other columns (combined map-side, so
    many copies of one key never meet in one task).
    """
    rest = [c for c in CURATED_SCHEMA.fieldNames() if c not in ("ship_name", "time_ts")]
    unique = (
        curated_rows.groupBy("ship_name", "time_ts")
        .agg(F.min(F.struct(*rest)).alias("_row"))
        .select("ship_name", "time_ts", *[F.col(f"_row.{c}").alias(c) for c in rest])
    )
    fresh = unique.join(store.curated().select("ship_name", "time_ts"), ["ship_name", "time_ts"], "left_anti")
    empty = store.spark.createDataFrame([], REJECTS_SCHEMA)
    return store.publish(fresh, empty, batch_id)


def batch_id_for(run_ts: dt.datetime, source_tag: str = "run") -> str:
    """A readable batch id for a run started at ``run_ts``."""
    return f"{source_tag}-{run_ts.strftime('%Y%m%dT%H%M%S%f')}"
