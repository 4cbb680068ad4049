"""Checks of the loaded warehouse: documented keys are unique, and references find their rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIQUE_KEYS = {"dim_time": "date_key", "dim_vehicles": "vehicle_id", "dim_drivers": "driver_id",
               "dim_event_types": "event_type_key", "fact_trip_safety": "trip_id", "fact_events": "event_id"}
REFERENCES = {"fact_trip_safety": ["vehicle_id", "driver_id", "date_key"],
              "fact_events": ["trip_id", "vehicle_id", "driver_id", "date_key", "event_type_key"]}


def warehouse_integrity_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per check of the star schema's tables, also where nothing is wrong.

    `unique` counts the rows whose key occurs in more than one row, `reference` those whose value the table that
    has it as its key lacks. Rows are counted per value first, so neither a repeated key nor a frequent value
    multiplies rows. Nulls are counted apart and break no rule.
    """
    owner = {column: table for table, column in UNIQUE_KEYS.items()}
    per_value = lambda table, column: tables[table].groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    parts = []
    for kind, table, column in [*(("unique", t, c) for t, c in UNIQUE_KEYS.items()),
                                *(("reference", t, c) for t, columns in REFERENCES.items() for c in columns)]:
        values = per_value(table, column)
        if kind == "unique":
            values = values.withColumn("wrong", F.col("rows") > 1)
        else:
            known = tables[owner[column]].select(F.col(column).alias("value"), F.lit(True).alias("known")).distinct()
            values = values.join(known, "value", "left").withColumn("wrong", F.col("known").isNull())
        count = lambda which: F.coalesce(F.sum(F.when(which, F.col("rows"))), F.lit(0))
        absent = F.col("value").isNull()
        parts.append(values.agg(count(F.lit(True)).alias("rows_checked"), count(absent).alias("null_rows"),
                                count(~absent & F.col("wrong")).alias("violations")).select(
            F.lit(kind).alias("check_type"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            "rows_checked", "null_rows", "violations", (F.col("violations") == 0).alias("passed")))
    return reduce(DataFrame.unionByName, parts)
