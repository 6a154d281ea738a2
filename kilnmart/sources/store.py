"""Writing warehouse and report tables so that an interrupted job can resume.

Parquet tables cannot be merged in place, and overwriting a folder that the
same plan reads destroys its input. Every table write therefore goes in two
phases: the new content is first *staged* to a folder of its own, then
*published* from there into the live table. A small journal table records
each finished phase, so a job that stops anywhere is repeated safely: staged
content is published again rather than recomputed, and published steps are
skipped.

Dimensions are published as whole snapshots. The fact and the report are
partitioned by month and published with dynamic partition overwrite, so a
load rewrites only the months it touches.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kilnmart.schemas import JOURNAL_SCHEMA


# Journal steps beside table writes: a run's begin and end, and a load's time.
RUN = "run"
LOAD_TIME = "load_time"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session without that setting gets a temporary folder of its
    own; a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="kilnmart-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def work_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/kilnmart/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame reliably, so lost executors do not recompute its plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_snapshot(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace only the partitions present in ``df``; others stay untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table that may not exist yet; a missing one reads as empty.

    Planning an empty read lists the folder, which fails for a missing path
    without reading any data.
    """
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException:
        return spark.createDataFrame([], schema)


class Journal:
    """Finished phases of multi-step jobs, one appended row per phase.

    The journal is read once per object and then kept up to date in memory:
    within a run this object is its only writer, and a rerun reads it afresh.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._done: set[tuple[str, str, str]] | None = None

    def _entries(self) -> set[tuple[str, str, str]]:
        if self._done is None:
            rows = read_or_empty(self.spark, self.path, JOURNAL_SCHEMA).collect()
            self._done = {(r.job_id, r.step, r.phase) for r in rows}
        return self._done

    def phases(self, job_id: str, step: str) -> set[str]:
        return {p for j, s, p in self._entries() if j == job_id and s == step}

    def mark(self, job_id: str, step: str, phase: str) -> None:
        row = self.spark.createDataFrame([(job_id, step, phase, True)], JOURNAL_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.path)
        self._entries().add((job_id, step, phase))

    def count_published(self, step: str, except_job: str) -> int:
        """How many other jobs have published ``step``."""
        return len({j for j, s, p in self._entries() if (s, p) == (step, "published") and j != except_job})

    def published_steps(self, job_id: str) -> list[str]:
        """The steps that a job has published, in the order of their names."""
        return sorted(s for j, s, p in self._entries() if j == job_id and p == "published")

    def begin(self, name: str) -> str:
        """The id of the unfinished run called ``name``, or of a new one."""
        runs = {j for j, step, _ in self._entries() if step == RUN and j.startswith(f"{name}.run-")}
        for job_id in runs:
            if "ended" not in self.phases(job_id, RUN):
                return job_id
        job_id = f"{name}.run-{uuid.uuid4().hex[:12]}"
        self.mark(job_id, RUN, "begun")
        return job_id

    def end(self, job_id: str) -> None:
        self.mark(job_id, RUN, "ended")

    def clear(self) -> None:
        """Forget every run, so that none is resumed."""
        self.spark.createDataFrame([], JOURNAL_SCHEMA).write.mode("overwrite").parquet(self.path)
        self._done = None

    def unfinished_load(self) -> dt.datetime | None:
        """The earliest load time of loads that have not published their orders yet."""
        times = [
            dt.datetime.fromisoformat(phase)
            for job_id, step, phase in self._entries()
            if step == LOAD_TIME and "published" not in self.phases(job_id, "f_order")
        ]
        return min(times, default=None)


def staged_write(
    journal: Journal,
    job_id: str,
    step: str,
    compute: Callable[[], DataFrame],
    stage_path: str,
    publish: Callable[[DataFrame], None],
) -> bool:
    """Run one table write in the stage-then-publish protocol.

    Returns False when the step had already been published by an earlier run.
    """
    spark = journal.spark
    done = journal.phases(job_id, step)
    if "published" in done:
        return False
    if "staged" not in done:
        # One plain folder: without rows it still holds the columns.
        compute().write.mode("overwrite").parquet(stage_path)
        journal.mark(job_id, step, "staged")
    publish(spark.read.parquet(stage_path))
    journal.mark(job_id, step, "published")
    return True
