"""Integrity checks for the star schema, covering constraints that a database enforces but file storage does not.

The author dimension and bridge table are optional. Facts join to a dimension on its surrogate key if it has one, and
otherwise on its natural key. All key comparisons are null-safe.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, struct, to_json

from bibliomill.operators.skew import skew_join
from bibliomill.session import run_concurrently
from bibliomill.sources.json_files import JSON_LINES_OPTIONS
from bibliomill.warehouse.star import (
    AUTHOR,
    BRIDGE,
    DIMENSIONS,
    FACT,
    FACT_DIMENSIONS,
    Dimension,
    Star,
)

RULES = ("duplicate_keys", "null_keys", "too_long", "orphans")

type _Key = tuple[str, ...]


class IntegrityError(RuntimeError):
    """Raised when a star schema is not published because it violates its key constraints."""


@dataclass(frozen=True)
class _Constraints:
    """A table's unique, not-null, maximum length and foreign key constraints."""

    unique: list[_Key]
    not_null: Sequence[str]
    max_lengths: dict[str, int]
    parents: dict[str, _Key]

    def broken_if(self, rule: str) -> str:
        conditions = {
            "duplicate_keys": (f"copies_{i} > 1" for i in range(len(self.unique))),
            "null_keys": (f"{column} IS NULL" for column in self.not_null),
            "too_long": (
                f"length({column}) > {limit}"
                for column, limit in self.max_lengths.items()
            ),
            "orphans": (f"in_{parent} IS NULL" for parent in self.parents),
        }
        return " OR ".join(conditions[rule]) or "false"


def _join_key(star: Star, dimension: Dimension) -> _Key:
    return (
        (dimension.id,)
        if dimension.id in star[dimension.table].columns
        else dimension.key
    )


def _get_constraints(star: Star, name: str) -> _Constraints:
    if name == FACT:
        return _Constraints(
            [("pub_id",)],
            ["pub_id"],
            {},
            {d.table: _join_key(star, d) for d in FACT_DIMENSIONS},
        )
    if name == BRIDGE:
        author_key = _join_key(star, AUTHOR)
        return _Constraints(
            [("pub_id", *author_key)],
            ["pub_id", *author_key],
            {},
            {AUTHOR.table: author_key, FACT: ("pub_id",)},
        )
    dimension = next(d for d in DIMENSIONS if d.table == name)
    unique = list(dict.fromkeys([dimension.key, _join_key(star, dimension)]))
    not_null = [
        column
        for key in unique
        for column in key
        if not (dimension.nullable and column in dimension.key)
    ]
    max_lengths = (
        dict.fromkeys(dimension.key, dimension.max_length)
        if dimension.max_length
        else {}
    )
    return _Constraints(unique, not_null, max_lengths, {})


def _join_parent_tables(
    df: DataFrame, star: Star, constraints: _Constraints
) -> DataFrame:
    for parent, key in constraints.parents.items():
        df = skew_join(
            df,
            star[parent].selectExpr(*key, f"true AS in_{parent}").distinct(),
            key,
            nulls_match=True,
        )
    return df


def _flag_violations(star: Star, name: str, as_text: bool) -> DataFrame:
    """Return each row's unique keys and violation flags. ``as_text`` encodes keys as JSON so tables can be unioned."""
    constraints = _get_constraints(star, name)
    key_exprs = [f"struct({', '.join(constraints.unique[i])})" for i in (0, -1)]
    return _join_parent_tables(star[name], star, constraints).selectExpr(
        f"'{name}' AS table_name",
        *(
            f"{f'to_json({key})' if as_text else key} AS key_{i}"
            for i, key in enumerate(key_exprs)
        ),
        *(f"{constraints.broken_if(rule)} AS {rule}" for rule in RULES[1:]),
    )


def _check_tables(star: Star, names: Sequence[str]) -> list[Row]:
    flagged_df = reduce(
        DataFrame.union,
        (_flag_violations(star, name, as_text=len(names) > 1) for name in names),
    )
    num_keys = max(len(_get_constraints(star, name).unique) for name in names)
    distinct_counts = ", ".join(f"count(DISTINCT key_{i})" for i in range(num_keys))
    agg_exprs = [
        "count(*) AS row_count",
        f"count(*) - array_min(array({distinct_counts})) AS duplicate_keys",
    ]
    agg_exprs += [f"count_if({rule}) AS {rule}" for rule in RULES[1:]]
    return flagged_df.groupBy("table_name").agg(*map(expr, agg_exprs)).collect()


def check_integrity(star: Star) -> DataFrame:
    """Check all tables concurrently and return one row per table with its ``row_count`` and violation count per rule.

    ``duplicate_keys`` counts the rows beyond the first per key. A dimension must be unique on both its natural and its
    surrogate key, and the higher duplicate count is reported. The four small dimensions are checked in a single query.
    """
    spark = star[FACT].sparkSession
    small_tables = [dimension.table for dimension in FACT_DIMENSIONS]
    batches = [small_tables, *([name] for name in star if name not in small_tables)]
    batch_results = run_concurrently(
        spark, {names[0]: partial(_check_tables, star, names) for names in batches}
    )
    findings = {
        name: {"table_name": name, **dict.fromkeys(("row_count", *RULES), 0)}
        for name in star
    }
    findings |= {
        row.table_name: row.asDict() for rows in batch_results.values() for row in rows
    }
    return spark.createDataFrame(pa.Table.from_pylist(list(findings.values())))


def _find_table_violations(star: Star, name: str, rules: Sequence[str]) -> DataFrame:
    df = star[name]
    constraints = _get_constraints(star, name)
    if "orphans" in rules:
        df = _join_parent_tables(df, star, constraints)
    if "duplicate_keys" in rules:
        for i, key in enumerate(constraints.unique):
            key_counts_df = (
                star[name].groupBy(*key).agg(expr(f"count(*) AS copies_{i}"))
            )
            df = skew_join(
                df, key_counts_df.filter(f"copies_{i} > 1"), key, nulls_match=True
            )
    violation_exprs = ", ".join(
        f"if({constraints.broken_if(rule)}, '{rule}', NULL)" for rule in rules
    )
    return (
        df.selectExpr(
            "*", f"'{name}' AS table_name", f"explode(array({violation_exprs})) AS rule"
        )
        .filter("rule IS NOT NULL")
        .select(
            "table_name",
            "rule",
            to_json(struct(*star[name].columns), JSON_LINES_OPTIONS).alias("row"),
        )
    )


def find_offending_rows(star: Star, findings: Iterable[Row]) -> DataFrame:
    """Return the rows that failed ``check_integrity``, as JSON. Tables without violations are not rescanned."""
    failed_rules = {
        finding["table_name"]: [rule for rule in RULES if finding[rule]]
        for finding in findings
    }
    violations = [
        _find_table_violations(star, name, rules)
        for name, rules in failed_rules.items()
        if rules
    ]
    return (
        reduce(DataFrame.union, violations)
        if violations
        else _find_table_violations(star, FACT, ["null_keys"]).limit(0)
    )
