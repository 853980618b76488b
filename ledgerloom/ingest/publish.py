"""Publish records to a landing zone in the layout the loaders expect, and correct published records."""

from pyspark.sql import DataFrame

from ledgerloom.domains import ACCOUNTS
from ledgerloom.errors import InvalidRequest
from ledgerloom.functions.canonical import canonical_json, json_object
from ledgerloom.functions.payload import IS_OBJECT, non_empty
from ledgerloom.ingest.triage import parse_valid_records, triage_lines
from ledgerloom.models.staging import ACCOUNT_DEFAULTS
from ledgerloom.operators.frames import derive, from_rows, project, summarise, union_all
from ledgerloom.operators.joins import semi_join_parent
from ledgerloom.session import checkpoint, run_concurrently
from ledgerloom.sources.landing import (
    BATCH_KEY,
    Batch,
    LandingFolder,
    batch_pattern,
    with_key_parts,
)
from ledgerloom.sources.publishing import Publication

_FOLDER_EXPR = "substring_index(object_key, '/', 3)"


def publish_records(
    lines: DataFrame, destination: LandingFolder, replace: bool = False
) -> None:
    """Write the valid lines as canonical JSON Lines. Publishing is idempotent.

    A batch folder that contains different records is overwritten if `replace` is set. Otherwise nothing is written,
    and `InvalidRequest` lists the conflicting folders. Files in all other folders are left unchanged.
    """
    publication = Publication(destination.spark, destination.folder)
    incoming = checkpoint(
        _canonicalize_lines(parse_valid_records(lines, line_text="payload"))
    )
    folders = [
        folder for (folder,) in incoming.selectExpr(_FOLDER_EXPR).distinct().collect()
    ]
    tagged_dfs = [project(incoming, "*", is_offered="true")]
    if existing_folders := [
        folder for folder in folders if destination.folder.exists(folder)
    ]:
        existing = triage_lines(
            destination.lines(existing_folders), line_text="payload"
        ).filter("verdict <> 'blank'")
        tagged_dfs.append(
            project(_canonicalize_lines(existing), "*", is_offered="false")
        )
    changed_folders = (
        _find_changed_folders(union_all(tagged_dfs), existing_folders)
        if existing_folders
        else []
    )
    _require_replace_flag(changed_folders, replace)
    _write_folders(
        publication,
        incoming,
        [*set(folders).difference(existing_folders), *changed_folders],
    )


def fill_account_defaults(
    landing: LandingFolder, batch: Batch | None = None, replace: bool = False
) -> list[str]:
    """Fill missing sub types and plan tiers in published accounts with the staging defaults.

    Republishes each affected folder in full, for one batch or for all, and returns those folders.
    Without `replace`, nothing is written and `InvalidRequest` lists the affected folders.
    """
    publication = Publication(landing.spark, landing.folder)
    fills = {
        field: f"IF({non_empty(field)} IS NULL, {default}, NULL)"
        for field, default in ACCOUNT_DEFAULTS.items()
    }
    patch_expr = f"IF({IS_OBJECT}, nullif({json_object(fills)}, '{{}}'), NULL)"
    triaged = triage_lines(
        landing.lines([batch_pattern(batch, ACCOUNTS)]),
        line_text="payload",
        changes=patch_expr,
    )
    lines = checkpoint(triaged.filter("verdict NOT IN ('blank', 'bad_key')"))
    folders = [
        folder
        for (folder,) in lines.filter("changes IS NOT NULL")
        .selectExpr(_FOLDER_EXPR)
        .distinct()
        .collect()
    ]
    _require_replace_flag(folders, replace)
    corrected = lines.withColumn(
        "corrected", canonical_json("nvl2(changes, line_text, NULL)", "changes")
    )
    _write_folders(
        publication,
        project(corrected, "object_key", line="coalesce(corrected, line_text)"),
        folders,
    )
    return sorted(folders)


def build_folder_manifest(landing: LandingFolder) -> DataFrame:
    """Read each batch folder and return its record count, distinct id count, size and last modified time."""
    record_aggs = {
        "record_count": "count(*)",
        "distinct_ids": "count(DISTINCT business_id)",
    }
    file_aggs = {"size_bytes": "sum(size_bytes)", "last_modified": "max(last_modified)"}
    record_stats = summarise(
        parse_valid_records(landing.lines()), ["object_key"], **record_aggs
    )
    return record_stats.join(
        summarise(landing.files(), ["object_key"], **file_aggs), "object_key"
    ).selectExpr(f"{_FOLDER_EXPR} AS folder", *record_aggs, *file_aggs)


def count_folder_records(landing: LandingFolder) -> DataFrame:
    """Count the occurrences of each record in each batch folder."""
    records = parse_valid_records(landing.lines(), line_text="payload").withColumn(
        "line", canonical_json("line_text")
    )
    group_keys = [
        f"{_FOLDER_EXPR} AS folder",
        "sha2(line, 256) AS raw_record_hash",
        "business_id",
    ]
    return summarise(records, group_keys, copies="count(*)")


def _canonicalize_lines(lines: DataFrame) -> DataFrame:
    return lines.select("object_key", canonical_json("line_text").alias("line"))


def _find_changed_folders(lines: DataFrame, folders: list[str]) -> list[str]:
    """Return the given folders in which the incoming and existing counts of any line differ."""
    counts = summarise(
        lines,
        [f"{_FOLDER_EXPR} AS folder", "sha2(line, 256)"],
        surplus="sum(IF(is_offered, 1, -1))",
    )
    changed_folders = {
        folder
        for (folder,) in counts.filter("surplus <> 0")
        .select("folder")
        .distinct()
        .collect()
    }
    return [folder for folder in folders if folder in changed_folders]


def _require_replace_flag(folders: list[str], replace: bool) -> None:
    if folders and not replace:
        raise InvalidRequest(
            f"replacing wasn't asked for, but records would differ in {', '.join(sorted(folders))}"
        )


def _write_folders(
    publication: Publication, lines: DataFrame, folders: list[str]
) -> None:
    """Write the `line` of each row whose `object_key` is in one of the given folders."""
    if not folders:
        return
    target_folders = from_rows(
        lines.sparkSession, [(folder,) for folder in folders], "folder string"
    )
    target_lines = with_key_parts(
        semi_join_parent(derive(lines, folder=_FOLDER_EXPR), target_folders, ["folder"])
    )
    staging_folder = publication.draft

    def write_domain(domain: str) -> None:
        # Rebalancing writes a small batch to a single file and splits a large one across many.
        batches = target_lines.filter(f"startswith(object_key, '{domain}/')").select(
            *BATCH_KEY, "line"
        )
        writer = batches.hint("rebalance", *BATCH_KEY).write.partitionBy(*BATCH_KEY)
        writer.text(staging_folder.uri_of(domain), compression="none")

    run_concurrently(
        lines.sparkSession,
        write_domain,
        {folder.partition("/")[0] for folder in folders},
    )
    publication.finish(folders)
