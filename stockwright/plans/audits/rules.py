"""Data quality audits for column values, keys and status transitions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright import errors
from stockwright.functions.statuses import is_valid_transition
from stockwright.operators import constraints
from stockwright.operators.history import with_previous_status
from stockwright.operators.joins import union_by_name
from stockwright.operators.staging import REQUIRED_COLUMNS, REQUIRED_LINE_FIELDS
from stockwright.sources.schemas import STORE_SCHEMAS, id_column
from stockwright.sources.store import Store


def audit_check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that violate a named check constraint, scanning each table once.

    `row_id` is the value of the row's first column. `warehouse_id` completes the composite key for
    inventory rows and is 0 for all other tables.
    """
    store = Store(spark, data_dir)
    return union_by_name(
        constraints.find_violations(
            store.read(table),
            constraints.value_rules(table),
            F.lit(table).alias("table_name"),
            F.col(id_column(table)).alias("row_id"),
            "warehouse_id" if table == "inventory" else F.lit(0).alias("warehouse_id"),
        )
        for table in STORE_SCHEMAS
    )


def audit_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing required fields in staged rows before they are loaded.

    `line_no` is the 1-based position of an order line, or 0 for top-level columns.
    """

    def flag_missing_field(
        is_missing: Column, column_name: str, line_no: Column
    ) -> Column:
        location = F.struct(
            F.lit(column_name).alias("column_name"), line_no.alias("line_no")
        )
        return F.when(is_missing, location)

    def check_line_fields(line: Column, index: Column) -> Column:
        return F.array(
            [
                flag_missing_field(line[name].isNull(), name, index + 1)
                for name in REQUIRED_LINE_FIELDS
            ]
        )

    entity = F.col("entity")
    row_violations = F.array(
        *(
            flag_missing_field(
                (entity == entity_type) & F.col(name).isNull(), name, F.lit(0)
            )
            for entity_type, column_names in REQUIRED_COLUMNS.items()
            for name in column_names
        )
    )
    line_violations = F.when(
        entity == "order", F.flatten(F.transform("order_lines", check_line_fields))
    )
    violations = F.array_compact(
        F.concat(row_violations, F.coalesce(line_violations, F.array()))
    )
    return (
        Store(spark, data_dir)
        .read("import_rows")
        .select("row_id", "entity", F.inline(violations))
    )


def audit_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys. Emails and category names are compared case-insensitively."""
    store = Store(spark, data_dir)
    return union_by_name(
        constraints.find_duplicate_keys(store.read(table), key).select(
            F.lit(name).alias("constraint_name"), "*"
        )
        for table in STORE_SCHEMAS
        for name, key in constraints.unique_keys(table).items()
    )


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned values across all foreign keys, with the row count for each value."""
    store = Store(spark, data_dir)
    return union_by_name(
        constraints.find_orphans(
            store.read(key.table), store.read(key.parent), key
        ).select(F.lit(key.name).alias("constraint_name"), "*")
        for key in constraints.FOREIGN_KEYS
    )


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violating rows per constraint, including constraints with no violations.

    Covers not-null and check constraints as well as primary, natural and foreign keys. A key
    shared by n rows counts as n - 1 violations.
    """
    store = Store(spark, data_dir)

    def count_violations(
        table: str, df: DataFrame, metrics: list[tuple[str, str, Column]]
    ) -> DataFrame:
        entries = (
            F.struct(
                F.lit(table), F.lit(name), F.lit(sqlstate), F.coalesce(count, F.lit(0))
            )
            for name, sqlstate, count in metrics
        )
        return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))

    summaries = []
    for table in STORE_SCHEMAS:
        df = store.read(table)
        rules_by_sqlstate = {
            errors.NOT_NULL_VIOLATION: constraints.not_null_rules(table, df.columns),
            errors.CHECK_VIOLATION: constraints.value_rules(table),
        }
        row_metrics = [
            (name, sqlstate, F.count_if(~predicate))
            for sqlstate, rules in rules_by_sqlstate.items()
            for name, predicate in rules.items()
        ]
        summaries.append(count_violations(table, df, row_metrics))
        for name, key in constraints.unique_keys(table, with_primary=True).items():
            duplicate_metric = (
                name,
                errors.UNIQUE_VIOLATION,
                F.sum(F.col("row_count") - 1),
            )
            summaries.append(
                count_violations(
                    table, constraints.find_duplicate_keys(df, key), [duplicate_metric]
                )
            )
    for key in constraints.FOREIGN_KEYS:
        orphans = constraints.find_orphans(
            store.read(key.table), store.read(key.parent), key
        )
        orphan_metric = key.name, errors.FOREIGN_KEY_VIOLATION, F.sum("row_count")
        summaries.append(count_violations(key.table, orphans, [orphan_metric]))
    return union_by_name(summaries).toDF(
        "table_name", "constraint_name", "sqlstate", "violating_rows"
    )


def audit_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find history rows with an invalid or discontinuous status transition.

    `illegal` flags transitions that the order lifecycle does not allow, including no-ops.
    `broken_chain` flags rows whose `old_status` differs from the previous row's `new_status`.
    """
    history = Store(spark, data_dir).read("order_status_history")
    is_illegal = F.col("old_status").isNotNull() & ~is_valid_transition(
        "old_status", "new_status"
    )
    return (
        with_previous_status(history, "expected_status")
        .drop("changed_at")
        .withColumn("broken_chain", ~F.equal_null("old_status", "expected_status"))
        .withColumn("illegal", is_illegal)
        .where(F.col("broken_chain") | F.col("illegal"))
    )
