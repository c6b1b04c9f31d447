"""An exact top-N ranking, maintained incrementally from the totals updated by each micro-batch."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidledger.operators.totals import top_n_rows
from bidledger.storage import folders
from bidledger.storage.workspace import stored

Total = tuple[str, Decimal | None]


class Leaderboard:
    """Track the top ``n`` names by total, plus a buffer of up to ``reserve`` more, persisted under ``folder``.

    Untracked names rank below the last tracked entry and can pass that cutoff only if their totals change. Totals
    can also decrease, which drains the buffer; the ranking is rebuilt only when fewer than ``n`` entries remain.
    """

    def __init__(self, spark: SparkSession, folder: str, n: int, reserve: int):
        self._spark = spark
        self._folder = folder
        self._n = n
        self._size = n + reserve

    def after(self, updated_totals: DataFrame, batch_id: int) -> list[Total]:
        """Apply a batch's updated (name, total) rows and return the top ``n``. Idempotent on replay."""
        updated_totals = stored(
            updated_totals.toDF("name", "total"),
            f"{self._folder}/changes/batch_id={batch_id}",
        )
        if not folders.exists(self._spark, self._record_of(batch_id)):
            previous_state = self._read(batch_id - 1) if batch_id else ([], True)
            leaders, tracks_all_names = self._advance(
                *previous_state, updated_totals, batch_id
            )
            state = {
                "head": [
                    (name, total if total is None else str(total))
                    for name, total in leaders
                ]
            }
            folders.write_marker(
                self._spark,
                self._record_of(batch_id),
                state | {"all": tracks_all_names},
            )
        return self._read(batch_id)[0][: self._n]

    def _advance(
        self,
        leaders: list[Total],
        tracks_all_names: bool,
        updated_totals: DataFrame,
        batch_id: int,
    ) -> tuple[list[Total], bool]:
        candidates = self._top(updated_totals).union(
            updated_totals.filter(F.col("name").isin([name for name, _ in leaders]))
        )
        ranking = sorted(
            (dict(leaders) | dict(candidates.collect())).items(), key=_rank_key
        )
        if not tracks_all_names:
            ranking = [
                entry for entry in ranking if _rank_key(entry) <= _rank_key(leaders[-1])
            ]
            if len(ranking) < self._n:
                ranking = [
                    tuple(row)
                    for row in self._top(self._all_totals(batch_id)).collect()
                ]
        return ranking[: self._size], tracks_all_names and len(ranking) < self._size

    def _all_totals(self, batch_id: int) -> DataFrame:
        """Snapshot and return the latest total per name, so the next rebuild reads only later changes."""
        snapshot_ids = map(
            int, folders.list_child_names(self._spark, f"{self._folder}/totals")
        )
        last_id = max(
            (snapshot_id for snapshot_id in snapshot_ids if snapshot_id < batch_id),
            default=None,
        )
        change_log = self._spark.read.parquet(f"{self._folder}/changes")
        if last_id is not None:
            totals = self._spark.read.parquet(
                f"{self._folder}/totals/{last_id}"
            ).withColumn("batch_id", F.lit(last_id))
            change_log = totals.unionByName(
                change_log.filter(F.col("batch_id") > last_id)
            )
        latest_totals = change_log.groupBy("name").agg(
            F.max_by("total", "batch_id").alias("total")
        )
        return stored(latest_totals, f"{self._folder}/totals/{batch_id}")

    def _top(self, totals: DataFrame) -> DataFrame:
        return top_n_rows(totals, "total", self._size, ["name"])

    def _read(self, batch_id: int) -> tuple[list[Total], bool]:
        state = folders.read_marker(self._spark, self._record_of(batch_id))
        return [
            (name, total and Decimal(total)) for name, total in state["head"]
        ], state["all"]

    def _record_of(self, batch_id: int) -> str:
        return f"{self._folder}/heads/{batch_id}"


def _rank_key(entry: Total) -> tuple:
    """Return a sort key that orders by total descending, nulls last, then by name."""
    name, total = entry
    return total is None, (total or Decimal()).copy_negate(), name
