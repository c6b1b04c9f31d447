"""Publish tables to the Spark catalog for use by dashboards."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bidledger.storage.editions import VersionStore
from bidledger.storage.workspace import unique_folder_path


def ensure_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create the namespace if it does not exist. ``location`` defaults to the session's warehouse."""
    location_clause = "" if location is None else " LOCATION :location"
    sql_args = {"name": namespace, "location": location}
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name){location_clause}", sql_args
    )


def create_unique_namespace(spark: SparkSession) -> str:
    """Create a unique namespace in the shared directory and return its name."""
    namespace = f"spending_{uuid.uuid4().hex}"
    ensure_namespace(spark, namespace, unique_folder_path(spark, "published"))
    return namespace


class PublishedTable:
    """A catalog table that is replaced by writing a new version and then updating the table location.

    A failed write leaves the table unchanged. A writer that publishes repeatedly, such as a streaming query,
    retains only its last two versions.
    """

    def __init__(self, spark: SparkSession, namespace: str, name: str):
        self._spark = spark
        self._name = f"{namespace}.{name}"
        self._editions = VersionStore(
            spark, f"{spark.catalog.getDatabase(namespace).locationUri}/{name}-editions"
        )

    def replace(self, df: DataFrame) -> None:
        """Publish ``df`` in the format set by ``spark.sql.sources.default``.

        Rebalancing writes a small report as one file without forcing a large one through a single task.
        """
        if current_version := self._editions.latest():
            self._editions.expire_own(keep=[current_version.number])
        metadata = {
            "source": self._spark.conf.get("spark.sql.sources.default"),
            "schema": df.schema.jsonValue(),
        }
        with self._editions.new(**metadata) as folder:
            df.hint("rebalance").write.save(f"{folder}/rows", metadata["source"])
        self._point_at(folder, **metadata)

    def read(self) -> DataFrame:
        """Read the table. A session without a persistent catalog first registers the latest version."""
        if self._spark.catalog.tableExists(self._name):
            self._spark.catalog.refreshTable(self._name)
        elif latest_version := self._editions.latest():
            self._point_at(latest_version.folder, **latest_version.note)
        return self._spark.table(self._name)

    def _point_at(self, folder: str, source: str, schema: dict) -> None:
        """Set the table location in one catalog operation, or recreate the table if its format or schema changed."""
        catalog = self._spark.catalog
        table_schema = StructType.fromJson(schema)
        description = f"{source} editions of {table_schema.simpleString()}"
        sql_args = {"name": self._name, "location": f"{folder}/rows"}
        if catalog.tableExists(self._name):
            if catalog.getTable(self._name).description == description:
                self._spark.sql(
                    "ALTER TABLE IDENTIFIER(:name) SET LOCATION :location", sql_args
                )
                return
            self._spark.sql("DROP TABLE IDENTIFIER(:name)", sql_args)
        catalog.createTable(
            self._name, sql_args["location"], source, table_schema, description
        )


def publish_table(df: DataFrame, namespace: str, name: str) -> None:
    """Replace ``namespace.name`` with ``df``."""
    PublishedTable(df.sparkSession, namespace, name).replace(df)


def read_published(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """Read the current version of ``namespace.name``."""
    return PublishedTable(spark, namespace, name).read()
