"""Model features of several tables, each prepared from a record of its column roles alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.roles import Roles, category_values, check_roles, features_from_roles, load_roles, save_roles
from kiln.runtime import read_table, workspace

ROLES = {
    "persons": Roles(
        key="record_id", target="income", weight="instance_weight",
        numeric=("age", "education_num", "capital_gain", "capital_loss", "hours_per_week", "wage_per_hour", "dividends_from_stocks", "weeks_worked_in_year"),
        left_out=("customer_id", "account_id", "snapshot_date")),
    "customer": Roles(key="c_custkey", target="c_mktsegment", numeric=("c_acctbal",), left_out=("c_name",)),
}


def features_by_roles(spark: SparkSession, root: str) -> DataFrame:
    """Numbers and one-hot categories of every person record and customer, by the stored roles of their tables."""
    parts = []
    for name, roles in ROLES.items():
        table = read_table(spark, root, name)
        check_roles(table, roles)
        folder = workspace(spark, "column_roles", name)
        save_roles(roles, category_values(table, roles.categorical(table)), folder)
        parts.append(features_from_roles(table, *load_roles(spark, folder)).select(F.lit(name).alias("source"), "row_key", "target", "weight", "features"))
    return reduce(DataFrame.unionByName, parts)
