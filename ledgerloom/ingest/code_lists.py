"""Load lookup tables from CSV files."""

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import literal
from ledgerloom.operators.frames import from_rows, project, summarise, union_all
from ledgerloom.quality.data_tests import key_tests, run_tests, store_results
from ledgerloom.session import run_concurrently
from ledgerloom.sources.lookups import lookup_table_name, read_code_files
from ledgerloom.sources.schemas import SOURCE_SCHEMAS
from ledgerloom.sources.store import TableStore


def load_code_lists(store: TableStore, csv_dir: str) -> DataFrame:
    """Overwrite each lookup table from its NAME.csv, store the key test results, and return a profile per code set."""
    code_dfs = read_code_files(store.spark, csv_dir)
    with store.transaction() as transaction:

        def load_code_set(code_set: str) -> DataFrame:
            lookup_df = transaction.replace(
                lookup_table_name(code_set), code_dfs[code_set]
            )
            return project(lookup_df, "*", code_set=literal(code_set))

        loaded_dfs = run_concurrently(store.spark, load_code_set, code_dfs)
        tests = [
            test
            for code_set in code_dfs
            for test in key_tests(lookup_table_name(code_set), ["code_value"])
        ]
        store_results(transaction, run_tests(store.spark, transaction.read, tests))
    return _profile_codes(
        union_all(
            loaded_dfs
            or [from_rows(store.spark, [], SOURCE_SCHEMAS["reference_codes"])]
        )
    )


def _profile_codes(codes_df: DataFrame) -> DataFrame:
    account_types_df = codes_df.filter("code_set = 'account_type'")
    parents_df = project(
        account_types_df, parent_code="code_value", has_parent="true"
    ).distinct()
    metrics = {
        "row_count": "count(*)",
        **{
            f"{flag}_count": f"count_if(is_{flag})"
            for flag in ("active", "paid", "success", "terminal")
        },
        "label_characters": "coalesce(sum(length(code_label)), 0)",
        "unknown_parents": "count_if(code_set = 'account_sub_type' AND has_parent IS NULL)",
    }
    rank_metrics_df = summarise(
        codes_df.join(parents_df, "parent_code", "left"),
        ["code_set", "tier_rank"],
        **metrics,
    )
    return summarise(
        rank_metrics_df,
        ["code_set"],
        **{name: f"sum({name})" for name in metrics},
        repeated_ranks="count_if(tier_rank IS NOT NULL AND row_count > 1)",
    )
