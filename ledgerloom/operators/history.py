"""SCD Type 2 validity intervals and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import comma_join
from ledgerloom.operators.frames import project, union_all
from ledgerloom.operators.sequences import with_last_known, with_next
from ledgerloom.operators.versions import first_per_key


def as_open_versions(df: DataFrame, valid_from: str) -> DataFrame:
    """Give each row an open-ended validity interval starting at `valid_from`."""
    return project(df, "*", valid_from=valid_from, valid_to="timestamp(NULL)")


def with_validity(
    versions: DataFrame, key: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Deduplicate by key and `valid_from`, and set `valid_to` to the next version's `valid_from`."""
    deduplicated = first_per_key(versions, [key, "valid_from"], tie_breakers)
    return with_next(deduplicated, [key], ["valid_from"], "valid_from", "valid_to")


def join_as_of(
    facts: DataFrame, versions: DataFrame, key: str, moment: str, fact_id: str
) -> DataFrame:
    """Add a `version` struct with the key's latest version whose `valid_from` is at or before the fact's `moment`.

    Facts and versions are unioned into one timeline and the versions are forward-filled. This avoids a range
    join, which would compare every fact with every version of the same key.
    """
    version_struct = (
        f"struct({comma_join(column for column in versions.columns if column != key)})"
    )
    # Version rows have a null fact ID, so they sort before facts with the same timestamp.
    timeline = union_all(
        [
            project(facts, "*", _moment=moment),
            project(versions, key, _moment="valid_from", _version=version_struct),
        ],
        fill_missing=True,
    )
    forward_filled = with_last_known(
        timeline, [key], ["_moment", fact_id], "_version", "version"
    )
    return forward_filled.filter("_version IS NULL").drop("_moment", "_version")
