"""Column-level data tests, and a runner that evaluates them in a single pass over each table."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.sql import comma_join, literal, is_in, total
from ledgerloom.operators.frames import from_rows, project, summarise, union_all
from ledgerloom.session import checkpoint, run_concurrently
from ledgerloom.sources.store import Transaction

TEST_RESULTS = "test_results"

# Resolves a table or model name to its DataFrame.
Relations = Callable[[str], DataFrame]

_LABEL_COLUMNS = ("model", "column_name", "test_name")
_NULL_TESTS_ID = -1


@dataclass(frozen=True)
class DataTest:
    """A test that evaluates the SQL expression `suspect` to a string for each row. Rows where it is null pass.

    Among the remaining rows, a uniqueness test counts one failure per duplicated value. Other tests count one
    failure per row, unless the value exists in the `parent` table and column.
    """

    model: str
    column_name: str
    test_name: str
    suspect: str
    parent: tuple[str, str] | None = None


def not_null(model: str, *columns: str) -> list[DataTest]:
    return [
        DataTest(model, column, "not_null", f"IF({column} IS NULL, '', NULL)")
        for column in columns
    ]


def unique(model: str, *columns: str) -> DataTest:
    """Build a uniqueness test. Nulls are ignored for a single column, but count as values in a composite key."""
    cast_exprs = [f"string({column})" for column in columns]
    key_expr = (
        cast_exprs[0]
        if len(cast_exprs) == 1
        else f"to_json(array({comma_join(cast_exprs)}))"
    )
    return DataTest(model, comma_join(columns), "unique", key_expr)


def key_tests(model: str, key: Sequence[str]) -> list[DataTest]:
    return [*not_null(model, *key), unique(model, *key)]


def accepted_values(model: str, column: str, values: Sequence[str]) -> DataTest:
    return DataTest(
        model, column, "accepted_values", f"IF({is_in(column, values)}, NULL, {column})"
    )


def relationship(
    model: str, column: str, parent: str, parent_column: str | None = None
) -> DataTest:
    return DataTest(
        model,
        column,
        "relationship",
        f"string({column})",
        (parent, parent_column or column),
    )


def run_tests(
    spark: SparkSession, get_table: Relations, tests: Sequence[DataTest]
) -> DataFrame:
    """Return one row per test with `rows_tested`, `failures`, `distinct_values` among the failures, and `passed`."""
    by_model = defaultdict(list)
    for test in tests:
        by_model[test.model].append(test)
    result_dfs = run_concurrently(
        spark,
        lambda group: checkpoint(_test_model(get_table, group)),
        by_model.values(),
    )
    # An empty table produces no counts, so add zero-count rows to report its tests as passing.
    default_rows = [
        (test.model, test.column_name, test.test_name, 0, 0, 0) for test in tests
    ]
    metrics = ("rows_tested", "failures", "distinct_values")
    schema = comma_join(
        [
            *(f"{label} string" for label in _LABEL_COLUMNS),
            *(f"{metric} bigint" for metric in metrics),
        ]
    )
    return summarise(
        union_all([from_rows(spark, default_rows, schema), *result_dfs]),
        _LABEL_COLUMNS,
        **{metric: f"sum({metric})" for metric in metrics},
        passed="sum(failures) = 0",
    )


def failing_values(get_table: Relations, tests: Sequence[DataTest]) -> DataFrame:
    """Return the values that fail the given `accepted_values` tests, with a row count for each."""

    def select_test_values(test: DataTest) -> DataFrame:
        labels = {
            "model": literal(test.model),
            "column_name": literal(test.column_name),
        }
        return project(get_table(test.model), **labels, found_value=test.suspect)

    failed_df = union_all(map(select_test_values, tests)).filter(
        "found_value IS NOT NULL"
    )
    return summarise(failed_df, failed_df.columns, row_count="count(*)")


def store_results(
    transaction: Transaction, results_df: DataFrame, checked_at: datetime | None = None
) -> DataFrame:
    """Upsert results into the test run history. A rerun with the same `checked_at` overwrites them."""
    timestamped_df = project(
        results_df, "*", checked_at=literal(checked_at or datetime.now(UTC))
    )
    return transaction.upsert(
        TEST_RESULTS, timestamped_df, ["checked_at", *_LABEL_COLUMNS]
    )


def _test_model(get_table: Relations, tests: Sequence[DataTest]) -> DataFrame:
    """Run one model's tests by counting the rows per tested value and checking for a matching parent row.

    All not-null tests are packed into one bit string per row, with a digit per test. Its low cardinality lets Spark
    aggregate it map-side, so only the other tests add significant shuffle volume.
    """
    null_tests = {
        test_id: test
        for test_id, test in enumerate(tests)
        if test.test_name == "not_null"
    }
    exprs = {
        test_id: test.suspect
        for test_id, test in enumerate(tests)
        if test_id not in null_tests
    }
    exprs[_NULL_TESTS_ID] = (
        "concat("
        + comma_join(
            f"nvl2({test.column_name}, '0', '1')" for test in null_tests.values()
        )
        + ")"
    )
    stack_expr = f"stack({len(exprs)}, {comma_join(f'{test_id}, {expr}' for test_id, expr in exprs.items())})"
    dfs = [
        get_table(tests[0].model).selectExpr(
            f"{stack_expr} AS (test, value)", "false AS vouches"
        )
    ]
    for test_id, test in enumerate(tests):
        if test.parent:
            parent, column = test.parent
            dfs.append(
                project(
                    get_table(parent),
                    test=str(test_id),
                    value=f"string({column})",
                    vouches="true",
                )
            )
    counts_df = summarise(
        union_all(dfs),
        ["test", "value"],
        held="count_if(NOT vouches)",
        vouched="bool_or(vouches)",
    )
    null_test_structs = comma_join(
        f"struct({test_id} AS test, IF(substring(value, {position}, 1) = '1', '', NULL) AS value)"
        for position, test_id in enumerate(null_tests, start=1)
    )
    unpack_expr = f"IF(test = {_NULL_TESTS_ID}, array({null_test_structs}), array(struct(test, value)))"
    counts_df = counts_df.selectExpr("held", "vouched", f"inline({unpack_expr})")

    labels = {
        label: f"elt(test + 1, {comma_join(literal(getattr(test, label)) for test in tests)})"
        for label in _LABEL_COLUMNS
    }
    failure_count_expr = f"""CASE WHEN value IS NULL OR vouched THEN 0
                        WHEN {labels["test_name"]} = 'unique' THEN int(held > 1)
                        ELSE held END"""
    return summarise(
        project(counts_df, "test", "held", failed=failure_count_expr),
        ["test"],
        **labels,
        rows_tested=total("held"),
        failures=total("failed"),
        distinct_values="count_if(failed > 0)",
    ).drop("test")
