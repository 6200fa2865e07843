"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "cardsentry", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    Adaptive execution stays on so joins and aggregations re-plan at run time;
    the session time zone is UTC so timestamps print the instants the jobs
    compute (parsing itself never depends on the zone).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, as named by spark.checkpoint.dir, or None."""
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
            directory = spark.sparkContext.getCheckpointDir()
    return directory.rstrip("/") if directory else None


def work_root(spark: SparkSession) -> str:
    """Where jobs keep the tables they write when the caller names no folder.

    The shared checkpoint folder when the session has one, else the session's
    warehouse folder (spark.sql.warehouse.dir), which a cluster points at
    shared storage. Neither is chosen here.
    """
    root = checkpoint_root(spark)
    if root:
        return root
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/cardsentry-work"


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below `work_root`."""
    return f"{work_root(spark)}/cardsentry-{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, purpose: str = "lineage") -> DataFrame:
    """Materialise `df` on shared storage and continue from the stored copy.

    Uses Spark's reliable checkpoint when the session names a checkpoint
    folder; otherwise writes the rows as a Parquet table below `work_root`
    and reads it back. Either way a lost executor cannot force the work
    before this point to be redone.
    """
    spark = df.sparkSession
    if checkpoint_root(spark):
        return df.checkpoint()
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def ship_by_value() -> None:
    """Send this package's Python functions to executors inside the task closure.

    Executors then need no installed copy of the package; only pandas,
    pyarrow and pyspark must be present there.
    """
    import cardsentry
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(cardsentry)
