"""Features of any table from a record of its column roles."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.columns import drop_columns


@dataclass(frozen=True)
class Roles:
    """What the columns of a table are for.  Columns that are not named are categorical."""

    key: str
    target: str
    numeric: Sequence[str] = ()
    weight: str | None = None
    left_out: Sequence[str] = ()

    def categorical(self, table: DataFrame) -> list[str]:
        named = {self.key, self.target, self.weight, *self.numeric, *self.left_out}
        return [c for c in table.columns if c not in named]


def check_roles(table: DataFrame, roles: Roles) -> None:
    """Fail if a key, target, weight or numeric column is absent; columns to leave out may be."""
    absent = [c for c in (roles.key, roles.target, roles.weight, *roles.numeric) if c and c not in table.columns]
    if absent:
        raise ValueError(f"the table lacks the columns {absent}")


def text_or_na(column: str):
    return F.coalesce(F.col(column).cast("string"), F.lit("NA"))


def category_values(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, slot, width): the different values of each column in code-point order, NULL being 'NA'."""
    if not columns:
        return table.sparkSession.createDataFrame([], "column string, value string, slot int, width int")
    cells = F.array(*[F.struct(F.lit(c).alias("column"), text_or_na(c).alias("value")) for c in columns])
    values = table.select(F.explode(cells).alias("cell")).select("cell.*").distinct()
    of_column = Window.partitionBy("column")
    return values.select(
        "column", "value", (F.row_number().over(of_column.orderBy("value")) - 1).cast("int").alias("slot"),
        F.count("value").over(of_column).cast("int").alias("width"))


def features_from_roles(table: DataFrame, roles: Roles, values: DataFrame) -> DataFrame:
    """(row_key, target, weight, features), one row for each key.

    ``features`` are the numbers in the order of the roles, then one slot for each of the
    ``values`` of every categorical column.  Missing numbers and weights are 0.
    """
    check_roles(table, roles)
    rows = drop_columns(table, roles.left_out).dropDuplicates([roles.key])

    def number(column: str):
        x = F.col(column).cast("double")
        return F.when(x.isNotNull() & ~F.isnan(x), x).otherwise(0.0)

    weight = number(roles.weight) if roles.weight else F.lit(1.0)
    categorical = roles.categorical(table)
    row = rows.select(
        F.col(roles.key).cast("long").alias("row_key"), F.col(roles.target).alias("target"), weight.alias("weight"),
        F.array(*map(number, roles.numeric)).cast("array<double>").alias("features"), *[text_or_na(c).alias(f"value{k}") for k, c in enumerate(categorical)])
    for k, column in enumerate(categorical):
        own = values.filter(F.col("column") == column).select(F.col("value").alias(f"value{k}"), "slot", "width")
        zeros = [F.array_repeat(F.lit(0.0), n) for n in (F.col("slot"), F.col("width") - F.col("slot") - 1)]
        row = row.join(own, f"value{k}").withColumn("features", F.concat("features", zeros[0], F.array(F.lit(1.0)), zeros[1])).drop(f"value{k}", "slot", "width")
    return row


def save_roles(roles: Roles, values: DataFrame, folder: str) -> DataFrame:
    """Store the roles and category values of a table; return the stored values."""
    spark = values.sparkSession
    spark.createDataFrame([(json.dumps(asdict(roles)),)], "roles string").write.mode("overwrite").text(f"{folder}/roles")
    values.write.mode("overwrite").parquet(f"{folder}/values")
    return spark.read.parquet(f"{folder}/values")


def load_roles(spark, folder: str) -> tuple[Roles, DataFrame]:
    """What :func:`save_roles` has stored, for rows that come later."""
    return Roles(**json.loads(spark.read.text(f"{folder}/roles").first()[0])), spark.read.parquet(f"{folder}/values")
