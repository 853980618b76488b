"""Business rule assertions for staged accounts and transactions."""

from pyspark.sql import DataFrame

from ledgerloom.functions.payload import lower_field, text
from ledgerloom.functions.sql import comma_join, is_present
from ledgerloom.models.graph import Models
from ledgerloom.models.staging import LAST_LOADED, account_versions
from ledgerloom.operators.frames import project, union_all
from ledgerloom.operators.versions import first_per_key

# Model name -> assertion name -> (checked column, SQL failure condition).
ASSERTIONS = {
    "stg_accounts": {
        "sub_type_matches_type": ("account_sub_type", "sub_type_fits IS NULL"),
        "sub_type_not_null": ("account_sub_type", "account_sub_type IS NULL"),
        "sub_type_from_payload": (
            "account_sub_type",
            "account_sub_type IS NULL AND sub_type_was_sent",
        ),
        "plan_tier_known": (
            "plan_tier",
            "plan_tier IS NOT NULL AND tier_is_listed IS NULL",
        ),
        "plan_tier_not_null": ("plan_tier", "plan_tier IS NULL"),
    },
    "stg_transactions": {"amount_non_negative": ("amount", "amount < 0")},
}


def assertion_failures(models: Models) -> DataFrame:
    """Return one row per assertion and failing account or transaction, with the offending value."""
    return union_all(
        [
            _evaluate_assertions(
                _accounts_with_check_columns(models),
                "account_id",
                ASSERTIONS["stg_accounts"],
            ),
            _evaluate_assertions(
                models.stg_transactions,
                "transaction_id",
                ASSERTIONS["stg_transactions"],
            ),
        ]
    )


def _accounts_with_check_columns(models: Models) -> DataFrame:
    payload_has_sub_type = f"""{is_present(text("account_sub_type"))}
                   OR {lower_field("account_type")} = 'investment' AND {is_present(text("investment_sub_type"))}"""
    versions_df = account_versions(
        models.raw("raw_accounts"), sub_type_was_sent=payload_has_sub_type
    )
    flags_df = first_per_key(versions_df, ["account_id"], LAST_LOADED).selectExpr(
        "account_id", "sub_type_was_sent"
    )
    join_keys = ["account_type", "account_sub_type"]
    return (
        models.stg_accounts.join(flags_df, "account_id", "left")
        .join(
            project(
                models.lookup("account_sub_type"), *join_keys, sub_type_fits="true"
            ),
            join_keys,
            "left",
        )
        .join(
            project(models.lookup("plan_tier"), "plan_tier", tier_is_listed="true"),
            "plan_tier",
            "left",
        )
    )


def _evaluate_assertions(
    df: DataFrame, key: str, assertions: dict[str, tuple[str, str]]
) -> DataFrame:
    failed_df = df.filter(
        " OR ".join(f"({condition})" for _, condition in assertions.values())
    )
    stack_args = comma_join(
        f"'{name}', string({col}), {condition}"
        for name, (col, condition) in assertions.items()
    )
    stacked_df = failed_df.selectExpr(
        key,
        f"stack({len(assertions)}, {stack_args}) AS (assertion, found_value, fails)",
    )
    return stacked_df.filter("fails").selectExpr(
        "assertion", f"{key} AS entity_id", "found_value"
    )
