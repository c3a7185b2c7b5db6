"""Validation of inserts, updates and deletes against the store's integrity constraints.

Rejections in this module use the name of the violated constraint as their message.
"""

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from stockwright import errors
from stockwright.functions.money import is_in_money_range, line_total
from stockwright.functions.refusals import reject_when
from stockwright.functions.statuses import PENDING
from stockwright.functions.times import timestamp_literal
from stockwright.operators import constraints
from stockwright.operators.identity import get_max_ids, with_new_ids
from stockwright.operators.joins import join_skewed_to_aggregate, union_by_name
from stockwright.operators.stock import QUANTITY_COLUMNS
from stockwright.sources.schemas import primary_key
from stockwright.sources.scratch import materialize

# Loads a store table by name.
TableLoader = Callable[[str], DataFrame]

# Default values for columns omitted from an insert. `created_at` defaults to the insert time.
DEFAULTS = {
    "is_active": True,
    "quantity_on_hand": 0,
    "quantity_reserved": 0,
    "status": PENDING,
    "total_amount": 0,
}
DERIVED_COLUMNS = ("quantity_available", "line_total")


def validate_inserts(
    table: str, df: DataFrame, tables: TableLoader, inserted_at: datetime
) -> DataFrame:
    """Materialize the rows to insert with defaults applied and either a new id or a `refusal`.

    `df` must have a unique `row_id` that defines the insert order. It may include any table column
    except the id and derived columns, which raise `RequestRejectedError`. For duplicate keys, only
    the first valid row is accepted.
    """
    existing = tables(table)
    identity_columns = [] if table == "inventory" else primary_key(table)
    for name in {*identity_columns, *DERIVED_COLUMNS}.intersection(df.columns):
        raise errors.RequestRejectedError(
            errors.GENERATED_COLUMN, f"column {name} cannot be written"
        )

    defaults = DEFAULTS | {"created_at": timestamp_literal(inserted_at)}
    fields = [field for field in existing.schema if field.name not in identity_columns]
    input_columns = {name: F.col(name) for name in df.columns}
    with_defaults = df.select(
        "row_id",
        *(
            F.lit((defaults | input_columns).get(f.name)).cast(f.dataType).alias(f.name)
            for f in fields
        ),
    )

    validated = with_defaults.withColumn(
        "refusal", _value_rejection(table, [field.name for field in fields])
    )
    validated = _with_orphan_rejection(table, validated, tables)
    is_valid = F.coalesce("refusal", "orphan").isNull()
    for name, key in constraints.unique_keys(
        table, with_primary=not identity_columns
    ).items():
        unique_violation = reject_when(
            F.col("key_taken"), errors.UNIQUE_VIOLATION, name
        )
        validated = constraints.with_key_taken(
            validated, existing, F.struct(*key), is_valid
        )
        validated = validated.withColumn(
            "refusal", F.coalesce("refusal", unique_violation)
        )
    validated = materialize(
        validated.select(
            *with_defaults.columns, F.coalesce("refusal", "orphan").alias("refusal")
        )
    )
    if not identity_columns:
        return validated
    (max_id,) = get_max_ids(existing)
    return materialize(
        with_new_ids(
            validated,
            identity_columns[0],
            max_id,
            ["row_id"],
            F.col("refusal").isNull(),
        )
    )


def _value_rejection(table: str, columns: list[str]) -> Column:
    rejections = [
        reject_when(~predicate, sqlstate, name)
        for sqlstate, rules in [
            (errors.NOT_NULL_VIOLATION, constraints.not_null_rules(table, columns)),
            (errors.CHECK_VIOLATION, constraints.value_rules(table)),
        ]
        for name, predicate in sorted(rules.items())
    ]
    if table == "order_items":
        rejections.insert(
            0,
            reject_when(
                ~is_in_money_range(line_total()), errors.OUT_OF_RANGE, "line_total"
            ),
        )
    return F.coalesce(*rejections)


def _with_orphan_rejection(table: str, df: DataFrame, tables: TableLoader) -> DataFrame:
    """Add an `orphan` rejection for missing or rejected parents, and a `parents_exist` flag."""
    rejections = [F.lit(None)]
    parents_exist = F.lit(True)
    for fk in sorted(fk for fk in constraints.FOREIGN_KEYS if fk.table == table):
        parents = tables(fk.parent)
        is_accepted = (
            F.col("refusal").isNull() if "refusal" in parents.columns else F.lit(True)
        )
        df = df.join(
            parents.select(fk.column, is_accepted.alias(fk.name)), fk.column, "left"
        )
        is_orphan = ~F.equal_null(fk.name, F.lit(True))
        rejections.append(reject_when(is_orphan, errors.FOREIGN_KEY_VIOLATION, fk.name))
        parents_exist &= F.col(fk.name).isNotNull()
    return df.withColumns(
        {"orphan": F.coalesce(*rejections), "parents_exist": parents_exist}
    )


def validate_copies(
    table: str, df: DataFrame, validated_parents: TableLoader
) -> DataFrame:
    """Validate rows as a load into an empty table and materialize them with their `refusal`.

    Rows keep their ids and are processed in id order; only accepted rows count towards uniqueness.
    `cascaded` marks rows rejected solely because a parent was rejected. All rows are materialized
    once, and only potential duplicates go through the uniqueness checks.
    """
    keys = constraints.unique_keys(table)
    validated = materialize(
        _with_orphan_rejection(
            table, _with_key_conflict_flag(df, keys.values()), validated_parents
        )
        .withColumn("refusal", _value_rejection(table, df.columns))
        .select(*df.columns, "refusal", "orphan", "parents_exist", "contested")
    )
    is_cascaded = (
        F.col("refusal").isNull() & F.col("orphan").isNotNull() & F.col("parents_exist")
    )
    rejection = F.coalesce("refusal", "orphan")
    output_columns = [
        *df.columns,
        rejection.alias("refusal"),
        is_cascaded.alias("cascaded"),
    ]
    if not keys:
        return validated.select(output_columns)

    conflicts = validated.where("contested").withColumn("row_id", F.col(df.columns[0]))
    for name, key in keys.items():
        unique_violation = reject_when(
            F.col("key_taken"), errors.UNIQUE_VIOLATION, name
        )
        conflicts = constraints.with_key_taken(
            conflicts, df.limit(0), F.struct(*key), rejection.isNull()
        )
        conflicts = materialize(
            conflicts.withColumn("refusal", F.coalesce("refusal", unique_violation))
        )
    return union_by_name(
        subset.select(output_columns)
        for subset in (validated.where("NOT contested"), conflicts)
    )


def _with_key_conflict_flag(df: DataFrame, keys: Iterable[list[Column]]) -> DataFrame:
    """Add a `contested` flag for rows with a duplicate key. False positives are possible.

    Rows are joined on only the first column of each key. For order items that is the parent id, so
    one shuffle serves both this join and the foreign key lookup.
    """
    flagged = df.withColumn("contested", F.lit(False))
    for first_part, *other_parts in keys:
        duplicates = (
            df.groupBy(first_part.alias("_part"), *other_parts)
            .count()
            .where(F.col("count") > 1)
        )
        duplicate_prefixes = materialize(duplicates.select("_part").distinct())
        may_conflict = (
            F.col("contested") | F.col("_part").isNotNull() | first_part.isNull()
        )
        flagged = flagged.join(duplicate_prefixes, first_part == F.col("_part"), "left")
        flagged = flagged.withColumn("contested", may_conflict).drop("_part")
    return flagged


def validate_updates(
    table: str, df: DataFrame, assignments: Mapping[str, Column], tables: TableLoader
) -> DataFrame:
    """Materialize the rows to update, applying `assignments` to those without a `refusal`.

    `df` may include extra columns referenced by `assignments`. The `before` struct holds the
    original row. The entire updated row must satisfy the constraints, and its keys must not match
    another row's existing or proposed keys, so the result is independent of row order.
    """
    existing = tables(table)
    if unknown_columns := assignments.keys() - {*existing.columns, *DERIVED_COLUMNS}:
        raise errors.RequestRejectedError(
            errors.INVALID_ARGUMENT, f"{table} has no column {min(unknown_columns)}"
        )
    identity_columns = [] if table == "inventory" else primary_key(table)
    generated_columns = sorted(
        {*identity_columns, *DERIVED_COLUMNS}.intersection(assignments)
    )
    fields = [
        field
        for field in existing.schema
        if field.name in assignments.keys() - generated_columns
    ]
    assignment_rejection = F.coalesce(
        *(
            reject_when(F.lit(True), errors.GENERATED_COLUMN, name)
            for name in generated_columns
        ),
        *(_conversion_rejection(assignments[field.name], field) for field in fields),
        F.lit(None),
    )
    proposed = df.withColumns(
        {"before": F.struct(*existing.columns), "refusal": assignment_rejection}
        | {
            field.name: assignments[field.name].try_cast(field.dataType)
            for field in fields
        }
    )
    rejection = F.coalesce("refusal", _value_rejection(table, existing.columns)).alias(
        "refusal"
    )
    validated = proposed.select(*existing.columns, "before", rejection)
    for name, key in constraints.unique_keys(
        table, with_primary=not identity_columns
    ).items():
        unique_violation = reject_when(
            F.col("key_shared"), errors.UNIQUE_VIOLATION, name
        )
        validated = _with_duplicate_key_flag(
            validated, existing, F.struct(*key), primary_key(table)
        )
        validated = validated.withColumn(
            "refusal", F.coalesce("refusal", unique_violation)
        ).drop("key_shared")
    validated = _with_orphan_rejection(table, validated, tables)
    rejection = F.coalesce("refusal", "orphan")
    after = F.when(rejection.isNull(), F.struct(*existing.columns)).otherwise(
        F.col("before")
    )
    result = validated.select(
        after.alias("after"), "before", rejection.alias("refusal")
    )
    return materialize(result.select("after.*", "before", "refusal"))


def _conversion_rejection(value: Column, field: StructField) -> Column:
    """Reject values that cannot be cast to the column type or that push stock beyond 32 bits."""
    cast_failed = value.isNotNull() & value.try_cast(field.dataType).isNull()
    if field.name in QUANTITY_COLUMNS:
        current_fits_int = F.col(field.name).try_cast("int").isNotNull()
        cast_failed |= (
            current_fits_int & value.isNotNull() & value.try_cast("int").isNull()
        )
    is_numeric = value.cast("string").try_cast("double").isNotNull()
    return F.coalesce(
        reject_when(cast_failed & is_numeric, errors.OUT_OF_RANGE, field.name),
        reject_when(cast_failed, errors.INVALID_NUMBER, field.name),
    )


def _with_duplicate_key_flag(
    proposed: DataFrame, existing: DataFrame, key: Column, pk_columns: list[str]
) -> DataFrame:
    original_pk = F.struct(*(F.col("before")[name].alias(name) for name in pk_columns))
    key_sources = [
        existing.select(key.alias("_key"), F.struct(*pk_columns).alias("holder")),
        proposed.select(key.alias("_key"), original_pk.alias("holder")),
    ]
    is_duplicate = (F.min("holder") != F.max("holder")).alias("key_shared")
    duplicate_keys = (
        union_by_name(key_sources).groupBy("_key").agg(is_duplicate).where("key_shared")
    )
    return join_skewed_to_aggregate(
        proposed.withColumn("_key", key), duplicate_keys, "_key"
    ).drop("_key")


def validate_deletes(table: str, df: DataFrame, tables: TableLoader) -> DataFrame:
    """Materialize the rows to delete, with a `refusal` if a non-cascading foreign key references them."""
    rejections = [reject_when(F.lit(False), errors.RESTRICT_VIOLATION, "")]
    with_counts = df
    for fk in constraints.FOREIGN_KEYS:
        if fk.parent == table and not fk.cascades:
            child_counts = constraints.count_rows_per_parent(tables(fk.table), fk)
            with_counts = with_counts.join(
                child_counts.toDF(fk.column, fk.name), fk.column, "left"
            )
            rejections.append(
                reject_when(F.col(fk.name) > 0, errors.RESTRICT_VIOLATION, fk.name)
            )
    return materialize(
        with_counts.select(*df.columns, F.coalesce(*rejections).alias("refusal"))
    )


def cascade_deletes(
    table: str, deleted: DataFrame, tables: TableLoader
) -> dict[str, DataFrame]:
    """Return the deleted rows and the child rows that the delete cascades to, by table name."""
    return {table: deleted} | {
        fk.table: tables(fk.table).join(deleted, fk.column, "left_semi")
        for fk in constraints.FOREIGN_KEYS
        if fk.parent == table and fk.cascades
    }


def get_remaining_rows(
    table: str, deleted: DataFrame, tables: TableLoader
) -> dict[str, DataFrame]:
    """Return the remaining rows of each table affected by `cascade_deletes`."""
    return {
        name: tables(name).join(deleted, primary_key(table), "left_anti")
        for name in cascade_deletes(table, deleted, tables)
    }
