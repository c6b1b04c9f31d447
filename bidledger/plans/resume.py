"""A refresh that resumes after its last completed step, so that a failed load never reruns the transform."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

from bidledger.plans.refresh import transform
from bidledger.reports.spending import PUBLISHED_REPORTS
from bidledger.sinks.catalog import ensure_namespace, publish_table
from bidledger.sources.snapshot import read_snapshot
from bidledger.storage import folders

SNAPSHOT_STEP = "snapshot"
STEPS = (SNAPSHOT_STEP, *PUBLISHED_REPORTS)


class ResumableRefresh:
    """A single refresh from CSV that can span multiple attempts.

    Progress is stored only in ``run_folder``, so an attempt can run in a new process; use a new folder for
    each monthly run. A step's completion marker is written after its output is committed. An interrupted
    step has no marker, so the next attempt overwrites its partial output.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_zone: str,
        snapshot: str,
        namespace: str,
        run_folder: str,
        files: int | None = None,
    ):
        self._spark = spark
        self._raw_zone = raw_zone
        self._snapshot = snapshot
        self._namespace = namespace
        self._run_folder = run_folder
        self._files = files

    def run(self) -> list[str]:
        """Run all remaining steps and return their names."""
        return list(self.attempt())

    def attempt(self) -> Iterator[str]:
        """Start a new attempt and run the remaining steps in order, yielding each once it is marked complete."""
        folders.require_no_overlap(self._spark, self._run_folder, self._snapshot)
        ensure_namespace(self._spark, self._namespace)
        attempts_path = f"{self._run_folder}/attempts"
        attempt_number = 1 + sum(
            name.isdigit()
            for name in folders.list_child_names(self._spark, attempts_path)
        )
        folders.write_marker(
            self._spark,
            f"{attempts_path}/{attempt_number}",
            {"raw_zone": self._raw_zone},
        )

        finished_steps = self.finished()
        for step in STEPS:
            if step not in finished_steps:
                self._do(step)
                folders.write_marker(
                    self._spark, self._record_of(step), {"attempt": attempt_number}
                )
                yield step

    def finished(self) -> dict[str, int]:
        """Map each finished step to the number of the attempt that completed it."""
        markers = {
            step: folders.read_marker(self._spark, self._record_of(step))
            for step in STEPS
        }
        return {step: marker["attempt"] for step, marker in markers.items() if marker}

    def _do(self, step: str) -> None:
        if step == SNAPSHOT_STEP:
            transform(self._spark, self._raw_zone, self._snapshot, self._files)
        else:
            curated = read_snapshot(self._spark, self._snapshot)
            publish_table(PUBLISHED_REPORTS[step].build(curated), self._namespace, step)

    def _record_of(self, step: str) -> str:
        return f"{self._run_folder}/finished/{step}"
