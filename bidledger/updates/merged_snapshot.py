"""A curated snapshot that supports monthly batch upserts and streaming upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidledger.operators.curation import CURATED_COLUMNS
from bidledger.operators.joins import lookup_join, sized_join
from bidledger.schema import DELIVERY_TIMESTAMPS
from bidledger.storage import folders
from bidledger.storage.editions import VersionStore
from bidledger.storage.workspace import intermediates
from bidledger.updates.deliveries import (
    TIMESTAMPED_SCHEMA,
    get_latest_deliveries,
    get_latest_timestamps,
    replace_tenders,
    delivery_order_key,
)


class MergedSnapshot:
    """A versioned table under ``root`` holding each tender's current curated rows and delivery timestamps.

    Each change commits a new version atomically, so an interrupted merge leaves the table unchanged and is
    safe to retry. ``merge`` rewrites the full table (copy-on-write). That is too expensive per micro-batch,
    so ``merge_batch`` writes only a delta layer; readers apply these to the base version (merge-on-read)
    until ``compact`` rewrites it. Input and output rows use the schema of ``curate_with_timestamps``.

    A rewrite retains the versions it supersedes, for in-flight readers, and expires older versions written by
    this instance.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self._spark = spark
        self._editions = VersionStore(spark, root)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the snapshot with the rows of a full export."""
        self._commit(rows, unidentified=None)

    def read(self) -> DataFrame:
        """Return the current rows, merging in any pending delta layers."""
        base_version, *layers = self._live_editions()
        rows = self._rows_of([base_version, *layers])
        if not layers:
            return rows
        latest_timestamps = get_latest_timestamps(
            self._rows_of(layers), stored=self._rows_of([base_version])
        )
        joined_df = sized_join(rows, latest_timestamps, ["tender_id"], "left")
        return joined_df.filter(
            F.col("newest").isNull() | (F.col("newest") == delivery_order_key())
        ).drop("newest")

    def merge(self, updates: DataFrame) -> None:
        """Upsert ``updates``, which must contain complete deliveries. This operation is idempotent."""
        with intermediates(self._spark):
            current_df = self.read()
            quarantined_df = self.unidentified()
            new_quarantined_df = lookup_join(
                _rows_without_tender_id(updates),
                quarantined_df.select(*DELIVERY_TIMESTAMPS).distinct(),
                DELIVERY_TIMESTAMPS,
                "left_anti",
            )
            self._commit(
                replace_tenders(current_df, get_latest_deliveries(updates, current_df)),
                quarantined_df.unionByName(new_quarantined_df),
            )

    def merge_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch as a delta layer without reading existing rows. Replayed batches are skipped.

        A delivery may span batches, so rows with the same timestamps as the stored delivery are added to it.
        """
        if batch_id > self._last_batch_id():
            with intermediates(self._spark):
                self._commit(
                    get_latest_deliveries(updates),
                    _rows_without_tender_id(updates),
                    self._live_editions(),
                    batch_id,
                )

    def compact(self) -> None:
        """Rewrite the current rows as a new base version, so that reads need no join."""
        with intermediates(self._spark):
            self._commit(self.read(), self.unidentified())

    def join_layers(self) -> None:
        """Combine the pending delta layers into one without rewriting the base version."""
        base_version, *layers = self._live_editions()
        rows, unidentified = (
            self._rows_of(layers, table).hint("rebalance")
            for table in ("rows", "unidentified")
        )
        self._commit(rows, unidentified, over=[base_version])

    def pending_batches(self) -> int:
        """Return the number of delta layers on top of the base version."""
        return len(self._live_editions()) - 1

    def pending_share(self) -> float:
        """Return the ratio of pending delta layer bytes to base version bytes."""
        paths = (
            f"{self._editions.folder(version)}/rows"
            for version in self._live_editions()
        )
        base_size, *layer_sizes = (
            folders.get_size_bytes(self._spark, path) for path in paths
        )
        return sum(layer_sizes) / base_size

    def unidentified(self) -> DataFrame:
        """Return the update rows quarantined for having no tender id."""
        return self._rows_of(self._live_editions(), "unidentified")

    def _commit(
        self,
        rows: DataFrame,
        unidentified: DataFrame | None,
        over: Sequence[int] = (),
        batch_id: int = -1,
    ) -> None:
        """Commit a delta layer on top of the versions in ``over``, or a new base version if ``over`` is empty."""
        if self._editions.latest() and list(over) != (
            live_versions := self._live_editions()
        ):
            self._editions.expire_own(keep=live_versions)
        with self._editions.new(
            over=list(over), batch_id=max(batch_id, self._last_batch_id())
        ) as folder:
            rows.select(*CURATED_COLUMNS, *DELIVERY_TIMESTAMPS).write.parquet(
                f"{folder}/rows"
            )
            if unidentified is None:
                folders.make_folder(self._spark, f"{folder}/unidentified")
            else:
                unidentified.write.parquet(f"{folder}/unidentified")

    def _last_batch_id(self) -> int:
        latest = self._editions.latest()
        return latest.note["batch_id"] if latest else -1

    def _live_editions(self) -> list[int]:
        """Return the version numbers of the current base and its delta layers."""
        if not (latest := self._editions.latest()):
            raise FileNotFoundError(f"There is no snapshot at {self.root}")
        return [*latest.note["over"], latest.number]

    def _rows_of(self, versions: Sequence[int], table: str = "rows") -> DataFrame:
        paths = (f"{self._editions.folder(version)}/{table}" for version in versions)
        return self._spark.read.schema(TIMESTAMPED_SCHEMA).parquet(*paths)


def _rows_without_tender_id(updates: DataFrame) -> DataFrame:
    return updates.filter(F.col("tender_id").isNull())
