"""Checkpoint and staging storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from claimbook.sources.files import Folder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder the cluster names in `spark.checkpoint.dir`.

    Only a local session, whose executors all see one disk, may fall back on a temporary folder of its own.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="claimbook-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch directory under the checkpoint directory; it is deleted when the application exits."""
    scratch_dir = Folder(
        spark,
        f"{get_checkpoint_dir(spark).rstrip('/')}/claimbook-{purpose}-{uuid.uuid4().hex}",
    )
    scratch_dir.create_temporary()
    return scratch_dir.path


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage to avoid recomputing it in plans that reuse it."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in a scratch directory and read it back.

    Unlike `checkpoint_dataframe`, this gives Spark accurate size statistics for choosing a broadcast join at planning time.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'stage')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
