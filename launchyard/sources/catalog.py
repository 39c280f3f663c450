"""Register warehouse tables as external tables in a Spark catalog database."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from launchyard.model import Table
from launchyard.sources.folders import path_digest

# Comment prefix for every table created by this module. Tables without it are never dropped.
_MARKER_PREFIX = "launchyard:"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogDatabase:
    """A catalog database containing the external tables of the warehouse at `root`.

    The default name combines the directory name with a path digest, so it is unique per warehouse.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        if name is not None and not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(
                f"A database name has only letters, digits and '_', unlike {name!r}."
            )
        digest = path_digest(spark, root)
        dir_name = re.sub("[^a-z0-9]+", "_", root.rpartition("/")[2].lower())
        self._spark, self._root = spark, root
        self._owner = f"{_MARKER_PREFIX}{digest}"
        self.name = (name or f"{dir_name}_{digest}").lower()

    def name_of(self, name: str) -> str:
        return f"`{self.name}`.{name}"

    def point(self, table: Table, location: str, only_if_held: bool = False) -> None:
        """Register or refresh an external table so it reflects the current files in `location`.

        With `only_if_held`, skip the table if it is missing or owned by another warehouse.
        """
        name = self.name_of(table.name)
        expected_comment = f"{self._owner} {location}"
        comment = self._comment(name)
        if comment == expected_comment:
            self._spark.catalog.refreshTable(name)
        elif not only_if_held or (comment or "").startswith(self._owner):
            self._make_room(name, comment)
            self._spark.sql(
                f"CREATE TABLE {name} ({table.schema}) USING parquet"
                f" LOCATION {_quote_sql_string(location)} COMMENT {_quote_sql_string(expected_comment)}"
            )

    def _comment(self, name: str) -> str | None:
        """Return the table's comment, or None if the table does not exist."""
        catalog = self._spark.catalog
        return (
            catalog.getTable(name).description or ""
            if catalog.tableExists(name)
            else None
        )

    def _make_room(self, name: str, comment: str | None) -> None:
        if comment is None:
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {_quote_sql_string(self._root)}"
            )
        elif comment.startswith(_MARKER_PREFIX):
            # The table is external, so dropping it does not delete its data files.
            self._spark.sql(f"DROP TABLE {name}")
        else:
            raise ValueError(f"{name} exists and does not belong to a warehouse.")
