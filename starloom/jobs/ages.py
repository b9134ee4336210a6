"""Refresh the ages and years since registration that were computed at load time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from starloom.functions.dates import age_on, calendar_years_since
from starloom.model import DATE_OF_BIRTH, REGISTER, Table
from starloom.operators.star import ROW_ID, StarReader
from starloom.runtime import map_concurrently, union_all
from starloom.sources.folders import stage
from starloom.sources.warehouse import ParquetWarehouse


def refresh_ages(
    source: StarReader, target: ParquetWarehouse, as_of: date
) -> DataFrame:
    """Recompute age and tenure from the stored dates, write both tables to `target`, and return old and new values.

    Rows with a null date keep their existing value. `target` may be the same as `source`.
    """
    derived_columns = {
        REGISTER: (
            "years_since_registration",
            calendar_years_since("registered_date", as_of),
        ),
        DATE_OF_BIRTH: ("age", age_on("dob", as_of)),
    }

    def compute_changes(table: Table) -> DataFrame:
        column, new_value = derived_columns[table]
        df = source.read(table).select(
            lit(table.name), table.key, column, coalesce(new_value, column)
        )
        return df.toDF(*ROW_ID, "old_value", "new_value")

    def rewrite_table(table: Table) -> None:
        column, new_value = derived_columns[table]
        target.replace(
            table, source.read(table).withColumn(column, coalesce(new_value, column))
        )

    target.create(list(derived_columns))
    changes = stage(union_all(map(compute_changes, derived_columns)))
    map_concurrently(target.spark, rewrite_table, derived_columns)
    return changes.selectExpr("*", "old_value IS DISTINCT FROM new_value AS is_changed")
