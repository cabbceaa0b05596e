"""A standing table whose rows are replaced study by study.

Plain Parquet has no MERGE, so the table is kept as a log of runs. Each
upsert writes one new folder holding the new rows of the studies it covers
plus one marker row per covered study, in a single Spark write. A folder
counts only once its write has committed (its ``_SUCCESS`` file exists), so
a run that stops half-way is invisible. Reading keeps, for every study, the
rows of the latest committed run that covers it: a covered study with no
new rows ends up with none, and studies a run does not cover keep their
rows. Nothing is ever deleted, so a reader never sees a study half-replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MARKER = "_is_marker"
# Names the run, in order. Two runs that start together share a number; their tokens set them apart.
_SEQ = "_run"


class StudyTable:
    """Rows keyed by ``study_id``, replaced a whole study at a time."""

    def __init__(self, spark: SparkSession, path: str, columns: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = list(columns)

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, root, root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def committed_runs(self) -> list[tuple[int, str]]:
        """``(sequence, folder)`` of every committed run, oldest first."""
        jvm, root, fs = self._fs()
        if not fs.exists(root):
            return []
        runs = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if not name.startswith("run_"):
                continue
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                runs.append((int(name.split("_")[1]), st.getPath().toString()))
        return sorted(runs)

    def upsert(self, study_ids: DataFrame, rows: DataFrame, token: str | None = None) -> str:
        """Replace the rows of the studies in ``study_ids`` by ``rows``.

        ``rows`` may hold no row for some covered studies; they are emptied.
        Returns the token naming the run folder.
        """
        runs = self.committed_runs()
        seq = (runs[-1][0] + 1) if runs else 1
        token = token or uuid.uuid4().hex[:12]
        ids = study_ids.select("study_id").distinct()
        data = rows.join(ids, "study_id", "left_semi").select(*self.columns).withColumn(_MARKER, F.lit(False))
        others = [c for c in self.columns if c != "study_id"]
        types = dict(rows.select(*self.columns).dtypes)
        markers = ids.select(
            "study_id", *[F.lit(None).cast(types[c]).alias(c) for c in others]
        ).select(*self.columns).withColumn(_MARKER, F.lit(True))
        out = data.unionByName(markers).withColumn(_SEQ, F.lit(f"{seq:08d}_{token}"))
        out.write.mode("errorifexists").parquet(f"{self.path}/run_{seq:08d}_{token}")
        return token

    def _all(self) -> DataFrame | None:
        runs = self.committed_runs()
        if not runs:
            return None
        return self.spark.read.parquet(*[p for _, p in runs])

    def read_keys(self) -> DataFrame | None:
        """Studies the table holds a committed state for, or None if it is empty."""
        df = self._all()
        return None if df is None else df.filter(F.col(_MARKER)).select("study_id").distinct()

    def read(self) -> DataFrame:
        """Current contents: for each study, the rows of its latest run."""
        df = self._all()
        if df is None:
            raise FileNotFoundError(f"no committed run under {self.path}")
        latest = df.filter(F.col(_MARKER)).groupBy("study_id").agg(F.max(_SEQ).alias("_latest"))
        return (
            df.filter(~F.col(_MARKER))
            .join(latest, "study_id")
            .filter(F.col(_SEQ) == F.col("_latest"))
            .select(*self.columns)
        )
