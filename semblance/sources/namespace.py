"""Tables registered by name in the session catalog."""

from pyspark.sql import DataFrame, SparkSession

from semblance.sources.tables import Table


class Namespace:
    """A catalog namespace whose tables are stored under one directory. Created if it does not exist."""

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.spark = spark
        self.name = name
        self.folder = path
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) LOCATION '{location}'",
            {"name": name},
        )

    def overwrite_table(self, name: str, rows: DataFrame) -> None:
        """Overwrite a table's data and schema. The catalog entry is updated only after the write completes."""
        self._stored(name).replace(rows)
        self._register(name)

    def scan_table(self, name: str) -> DataFrame:
        """Read a table by name, registering it first if it is not in the session catalog."""
        if not self.spark.catalog.tableExists(f"{self.name}.{name}"):
            self._register(name)
        return self.spark.table(f"{self.name}.{name}")

    def _register(self, name: str) -> None:
        """Register the latest version as a view, so that a single statement swaps both data and schema."""
        table = self._stored(name)
        full_name = f"{self.name}.{name}"
        (part,) = table.version().parts
        location = f"{table.folder}/{part}".replace("`", "``")
        command = "ALTER" if self.spark.catalog.tableExists(full_name) else "CREATE"
        self.spark.sql(
            f"{command} VIEW `{self.name}`.`{name}` AS SELECT * FROM parquet.`{location}`"
        )

    def _stored(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}")
