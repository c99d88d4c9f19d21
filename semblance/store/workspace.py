"""A workspace: the root folder for all tables, image files and indexes of one catalogue."""

import hashlib
import logging
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from semblance.layout import EMBEDDING_DIM
from semblance.scratch import new_folder
from semblance.session import ship_package
from semblance.sources import filesystem
from semblance.sources.namespace import Namespace
from semblance.sources.partitioned import KeyedTable
from semblance.sources.tables import Table
from semblance.store.recommendation_table import RecommendationTable
from semblance.store.vector_index import VectorIndex
from semblance.store.vector_table import VectorTable

logger = logging.getLogger(__name__)

DEFAULT_INDEX = "image_embeddings_index"


class Workspace:
    """Provides access to tables and indexes by name. It is stateless, so any session can resume another's work."""

    def __init__(self, spark: SparkSession, folder: str):
        ship_package(spark)
        self.spark = spark
        self.folder = filesystem.qualify(spark, folder)
        self.pictures = self.path("pictures")

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Workspace":
        """Create a workspace in the session's shared scratch folder."""
        return cls(spark, new_folder(spark, purpose))

    @cached_property
    def namespace(self) -> Namespace:
        """The workspace's namespace in the session catalog."""
        name = f"semblance_{hashlib.sha256(self.folder.encode()).hexdigest()[:12]}"
        return Namespace(self.spark, name, self.path("tables"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path(f"tables/{name}"))

    def keyed_table(self, name: str, key_columns: list[str]) -> KeyedTable:
        return KeyedTable(self.spark, self.path(f"tables/{name}"), key_columns)

    def vector_table(self, name: str = "image_embeddings") -> VectorTable:
        return VectorTable(self.spark, self.path(f"tables/{name}"))

    def recommendation_table(
        self, name: str = "recommendation_lists"
    ) -> RecommendationTable:
        return RecommendationTable(self.spark, self.path(f"tables/{name}"))

    def index(self, name: str = DEFAULT_INDEX) -> VectorIndex:
        return VectorIndex(self.spark, self.path(f"indexes/{name}"))

    def create_vector_table(self, dimension: int = EMBEDDING_DIM) -> VectorTable:
        """Return the vector table, creating an empty one if it does not exist."""
        table = self.vector_table()
        table.create(dimension)
        return table

    def report(self, name: str, rows: DataFrame) -> int:
        """Overwrite a table with rows that need review, such as rejected input. Log and return the row count."""
        table = self.table(name)
        observation = Observation()
        table.replace(rows.observe(observation, F.count("*").alias("rows")))
        logger.info("%s: %d rows in %s", name, observation.get["rows"], table.folder)
        return observation.get["rows"]
