"""The star schema warehouse, stored as Parquet tables registered in the Spark catalog."""

import hashlib
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.functions.keys import CONTENT_HASH_TYPE
from starloom.model import TABLES, TABLES_BY_NAME, Table, to_ddl
from starloom.operators.keyed import first_per_key
from starloom.operators.star import StarReader
from starloom.runtime import map_concurrently
from starloom.sources.folders import Folder
from starloom.sources.slices import BucketedTable
from starloom.sources.tables import KeyedLog


class Warehouse(StarReader, Protocol):
    """The interface that a load target must implement."""

    def create(self, tables: Sequence[Table] = TABLES) -> None:
        """Create any missing objects, leaving existing ones unchanged."""

    def insert(
        self,
        table: Table,
        source_df: DataFrame,
        order_by: Sequence[str],
        row_count: int = 0,
    ) -> None:
        """Insert the first source row, by `order_by`, for each new key. Source rows must be valid for the table.

        Existing rows are never updated, so it is safe to retry an insert or resume an interrupted one.
        Cache or stage `source_df`, as it may be read more than once. Its estimated `row_count` is a layout hint.
        """

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows. The caller must ensure that their keys are new and unique."""

    def count_new_keys(self, table: Table, df: DataFrame) -> int:
        """Return the number of rows that an `insert` of `df` would add."""

    def erased_users(self) -> DataFrame | None:
        """Return the `user_hash` of each erased user, who must not be reloaded, or None if there are none."""


class ErasableWarehouse(Warehouse, Protocol):
    """A `Warehouse` that also supports deleting rows."""

    def delete(self, table: Table, keys: DataFrame) -> None:
        """Atomically delete the rows whose key appears in the key column of `keys`, which must be staged."""

    def bar_users(self, user_hashes: DataFrame) -> None:
        """Add distinct `user_hash` values to `erased_users`."""

    def superseded(self) -> list[str]:
        """Return the directories that may still contain deleted rows."""


class ParquetWarehouse:
    """Six tables stored under `path` and registered in the catalog under `database` for SQL access.

    `lineage` gives the names and types of extra columns that record the source of each row.
    Keys stay unique as long as each table has a single writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        database: str | None = None,
        lineage: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.path = Folder(spark, path).qualified_path()
        self.database = (
            database or f"star_{hashlib.sha256(self.path.encode()).hexdigest()[:16]}"
        )
        self.lineage = lineage or {}
        self._erased = KeyedLog(
            spark, f"{self.path}/erased_users", {"user_hash": CONTENT_HASH_TYPE}
        )
        # Holds one empty marker directory per added column, named `<position>.<table>.<column>.<type>`.
        self._added_columns = Folder(spark, f"{self.path}/added_columns")
        self._stores = {
            table: BucketedTable(
                spark,
                f"{self.path}/{table.name}",
                table.schema | self.lineage,
                table.key,
            )
            for table in TABLES
        }
        for marker in sorted(self._added_columns.names()):
            _, table_name, column, dtype = marker.split(".")
            self._stores[TABLES_BY_NAME[table_name]].schema[column] = dtype

    def catalog_name(self, table: Table) -> str:
        return f"`{self.database}`.`{table.name}`"

    def create(self, tables: Sequence[Table] = TABLES) -> None:
        """Create the database and any missing `tables`, recording their primary keys and varchar lengths."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote_sql_string(self.path)}"
        )
        map_concurrently(self.spark, self._create_table, tables)

    def read(self, table: Table) -> DataFrame:
        return self._stores[table].read()

    def insert(
        self,
        table: Table,
        source_df: DataFrame,
        order_by: Sequence[str],
        row_count: int = 0,
    ) -> None:
        """Insert the first source row for each key that is not already in the table."""
        required_columns = dict.fromkeys([*table.columns, *self.lineage, *order_by])
        deduplicated_df = first_per_key(
            source_df.selectExpr(*required_columns), [table.key], order_by
        )
        self.append(
            table,
            deduplicated_df.join(
                self.taken_keys(table, source_df), table.key, "left_anti"
            ),
            row_count,
        )

    def count_new_keys(self, table: Table, df: DataFrame) -> int:
        return (
            df.select(table.key)
            .distinct()
            .join(self.taken_keys(table, df), table.key, "left_anti")
            .count()
        )

    def taken_keys(self, table: Table, source_df: DataFrame) -> DataFrame:
        """Return a superset of the existing keys that occur in the cached `source_df`, using bucket pruning.

        The merge join hint stops Spark from broadcasting millions of keys based on their compressed size.
        """
        return (
            self._stores[table].read_matching(source_df).select(table.key).hint("merge")
        )

    def append(self, table: Table, rows: DataFrame, row_count: int = 0) -> None:
        """Append rows with new keys, sizing files for about `row_count`. Lineage and added columns default to null."""
        store = self._stores[table]
        provided = {*table.columns, *rows.columns}
        null_columns = {
            name: lit(None).cast(dtype)
            for name, dtype in store.schema.items()
            if name not in provided
        }
        store.append(
            rows.withColumns(null_columns) if null_columns else rows, row_count
        )
        if self._is_registered(table):
            self.spark.catalog.refreshTable(self.catalog_name(table))

    def replace(
        self, table: Table, rows: DataFrame, buckets: int | None = None
    ) -> None:
        """Atomically overwrite a table with `rows`, in at most `buckets` buckets if specified."""
        self._stores[table].replace(
            rows, lambda: self._point_at_current_files(table), buckets
        )

    def delete(self, table: Table, keys: DataFrame) -> None:
        """Rewrite the table without the rows that match `keys`. Does nothing if `keys` is empty."""
        if not keys.isEmpty():
            self.replace(table, self.read(table).join(keys, table.key, "left_anti"))

    def add_columns(self, table: Table, schema: dict[str, str]) -> None:
        """Permanently add any missing `schema` columns to a table. They are null until the table is rewritten."""
        store = self._stores[table]
        for name in [name for name in schema if name not in store.schema]:
            position = len(self._added_columns.names())
            (
                self._added_columns
                / f"{position:04d}.{table.name}.{name}.{schema[name]}"
            ).create()
            store.schema[name] = schema[name]
        if self._is_registered(table):
            catalog_columns = self.spark.table(self.catalog_name(table)).columns
            if missing_columns := {
                name: dtype
                for name, dtype in schema.items()
                if name not in catalog_columns
            }:
                self.spark.sql(
                    f"ALTER TABLE {self.catalog_name(table)} ADD COLUMNS ({to_ddl(missing_columns)})"
                )

    def erased_users(self) -> DataFrame | None:
        return self._erased.read() if self._erased.exists() else None

    def bar_users(self, user_hashes: DataFrame) -> None:
        self._erased.append(user_hashes, ["user_hash"])

    def copy_from(self, source: StarReader, tables: Sequence[Table] = TABLES) -> None:
        """Create `tables` and copy the rows from `source` whose keys are not already present."""

        def copy_table(table: Table) -> None:
            source_df = source.read(table)
            self.append(
                table,
                source_df.join(self.read(table), table.key, "left_anti"),
                source_df.count(),
            )

        self.create(tables)
        map_concurrently(self.spark, copy_table, tables)

    def size_in_bytes(self, table: Table) -> int:
        return self._stores[table].size_in_bytes()

    def superseded(self) -> list[str]:
        """Return the directories from earlier runs that were superseded by rewrites and are no longer read."""
        return [path for store in self._stores.values() for path in store.superseded()]

    def _is_registered(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self.catalog_name(table))

    def _location(self, table: Table) -> str:
        return _quote_sql_string(self._stores[table].current().path)

    def _point_at_current_files(self, table: Table) -> None:
        if self._is_registered(table):
            self.spark.sql(
                f"ALTER TABLE {self.catalog_name(table)} SET LOCATION {self._location(table)}"
            )

    def _create_table(self, table: Table) -> None:
        store = self._stores[table]
        is_new = not store.exists()
        store.create()
        column_types = store.schema | {
            field.name: f"varchar({field.width})" for field in table.text_fields
        }
        columns = ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.catalog_name(table)} ({columns}) USING parquet "
            "OPTIONS (recursiveFileLookup true) "
            f"LOCATION {self._location(table)} TBLPROPERTIES ('primary_key' = '{table.key}')"
        )
        if not is_new:
            self._point_at_current_files(table)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
