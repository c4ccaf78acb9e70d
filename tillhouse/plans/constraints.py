"""Length, not-null, data type and primary key constraints that a relational schema enforces but Parquet does not."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
)

from tillhouse.functions.parsing import FIELD_PARSERS, readable_id
from tillhouse.operators.columns import (
    evaluate_once,
    explode_matching_cases,
    named_struct,
)
from tillhouse.operators.joins import lookup_join, with_size_estimate
from tillhouse.schemas import FIELDS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table

# Maximum length of each field, in characters.
MAX_LENGTHS = {
    "saleid": 50,
    "productid": 50,
    "productname": 255,
    "brand": 100,
    "category": 100,
    "retailerid": 50,
    "retailername": 255,
    "channel": 50,
    "location": 255,
    "quantity": 50,
    "price": 100,
    "saledate": 50,
}
OPTIONAL_FIELDS = ("brand", "category", "location")

_LINE_KEY = ("source_file", "line_no")


class ConstraintError(Exception):
    """Raised when a write would violate a constraint. `violations` lists every violation."""

    def __init__(self, violations: DataFrame):
        super().__init__(
            f"rows break the storage rules, for example {violations.first()}"
        )
        self.violations = violations


def find_constraint_violations(df: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one row per input row, field and violated constraint: max_length, not_null, data_type or primary_key."""
    checks = [
        *(
            (length(name) > limit, _build_violation_struct(name, "max_length"))
            for name, limit in MAX_LENGTHS.items()
        ),
        *(
            (isnull(name), _build_violation_struct(name, "not_null"))
            for name in FIELDS
            if name not in OPTIONAL_FIELDS
        ),
        *(
            (
                isnotnull(name) & parse(name).isNull(),
                _build_violation_struct(name, "data_type"),
            )
            for name, parse in FIELD_PARSERS.items()
        ),
    ]
    pk_violations = _find_primary_key_conflicts(df, facts).select(
        *_LINE_KEY, inline(array(_build_violation_struct("saleid", "primary_key")))
    )
    return explode_matching_cases(df, _LINE_KEY, checks).unionByName(pk_violations)


def enforce_constraints(df: DataFrame, facts: DataFrame) -> None:
    """Raise ConstraintError if any input row violates a constraint."""
    violations = materialize(find_constraint_violations(df, facts))
    if not violations.isEmpty():
        raise ConstraintError(violations)


def validate_and_append(table: Table, df: DataFrame, facts: DataFrame) -> None:
    """Append the input rows to a table, or raise ConstraintError and write nothing."""
    enforce_constraints(df, facts)
    table.append(df)


def _build_violation_struct(column: str, rule: str) -> Column:
    return named_struct(column_name=lit(column), rule_name=lit(rule))


def _find_primary_key_conflicts(df: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the lines whose sale id already exists in `facts` or appears on an earlier line."""
    incoming_ids = df.select(
        *_LINE_KEY, evaluate_once(sale_id=readable_id("saleid"))
    ).filter(isnotnull("sale_id"))
    conflicting_ids = (
        incoming_ids.groupBy("sale_id")
        .agg(F.min(struct(*_LINE_KEY)).alias("first_line"), count("*").alias("claims"))
        .join(facts.select("sale_id", lit(True).alias("stored")), "sale_id", "left")
        .filter(col("stored") | (col("claims") > 1))
    )
    conflicting_lines = lookup_join(
        incoming_ids, with_size_estimate(conflicting_ids), "sale_id", "inner"
    )
    return conflicting_lines.filter(
        col("stored") | (struct(*_LINE_KEY) != col("first_line"))
    )
