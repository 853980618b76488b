"""Manually maintained lookup tables that map codes to labels and attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from ledgerloom.operators.frames import project
from ledgerloom.sources.files import Folder, escape_glob
from ledgerloom.sources.schemas import CODE_LIST_SCHEMA
from ledgerloom.sources.tables import Tables

REFERENCE_CODES_TABLE = "reference_codes"
MAX_BROADCAST_BYTES = 8 * 2**20

# Maps model column names to stored column names for each code set. `code_value` is aliased to the code set's name.
LOOKUP_COLUMNS = {
    "account_type": {
        "account_type_label": "code_label",
        "account_type_group": "code_group",
    },
    "account_sub_type": {
        "account_type": "parent_code",
        "account_sub_type_label": "code_label",
        "account_sub_type_group": "code_group",
    },
    "plan_tier": {
        "plan_tier_label": "code_label",
        "plan_tier_rank": "tier_rank",
        "is_paid_tier": "is_paid",
    },
    "transaction_type": {
        "transaction_type_label": "code_label",
        "transaction_flow": "code_group",
    },
    "transaction_status": {
        "transaction_status_label": "code_label",
        "is_successful_status": "is_success",
        "is_terminal_status": "is_terminal",
    },
    "signup_channel": {
        "signup_channel_label": "code_label",
        "channel_group": "code_group",
        "is_paid": "is_paid",
    },
    "kyc_status": {
        "kyc_status_label": "code_label",
        "is_approved": "is_success",
        "is_terminal": "is_terminal",
    },
}

# RFC 4180 with a header. An empty field is null and "" is an empty string.
CSV_FORMAT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def lookup_table_name(code_set: str) -> str:
    return f"lookup_{code_set}"


def read_code_list(tables: Tables, code_set: str) -> DataFrame:
    """Read a code set as stored in its dedicated lookup table, falling back to the shared `reference_codes` table."""
    table = _resolve_lookup_table(tables, code_set)
    codes_df = tables.read(table)
    return (
        codes_df.filter(f"code_set = '{code_set}'").drop("code_set")
        if table == REFERENCE_CODES_TABLE
        else codes_df
    )


def lookup(tables: Tables, code_set: str) -> DataFrame:
    """Return a code set with the column names used by the models, adding a broadcast hint if its table is small."""
    lookup_df = project(
        read_code_list(tables, code_set),
        **{code_set: "code_value"},
        **LOOKUP_COLUMNS[code_set],
    )
    return (
        broadcast(lookup_df)
        if tables.size_of(_resolve_lookup_table(tables, code_set))
        <= MAX_BROADCAST_BYTES
        else lookup_df
    )


def _resolve_lookup_table(tables: Tables, code_set: str) -> str:
    return (
        lookup_table_name(code_set)
        if tables.exists(lookup_table_name(code_set))
        else REFERENCE_CODES_TABLE
    )


def read_code_files(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read each NAME.csv in a folder, keyed by NAME. A header or type mismatch fails the read."""
    folder = Folder(spark, path)
    # Spark reads "" as null unless `nullValue` is set to another string.
    strict_options = {"mode": "FAILFAST", "enforceSchema": "false", "nullValue": "\0"}
    reader = spark.read.schema(CODE_LIST_SCHEMA).options(**CSV_FORMAT, **strict_options)
    file_names = [
        entry.name for entry in folder.entries() if entry.name.endswith(".csv")
    ]
    return {
        name.removesuffix(".csv"): reader.csv(escape_glob(folder.uri_of(name)))
        for name in file_names
    }
