"""Referential integrity checks that use aggregation instead of joins.

Every record references its own id and those of its parents. Once the references to each id are counted by domain,
all orphan and mismatch metrics are sums over those counts. This takes a single pass regardless of the number of
checks, and hot keys (such as an id in a third of the records) are partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.domains import DOMAINS, Domain
from ledgerloom.functions.sql import is_present, total
from ledgerloom.operators.frames import summarise

_REFERENCES_EXPR = """stack(3,
    'customers', customer_id, string(NULL),
    'accounts', account_id, customer_id,
    'merchants', merchant_id, string(NULL)) AS (parent, parent_id, owner)"""

# An event's account and a transaction's merchant are optional, so those references only count when present.
_IS_RELEVANT = f"""domain = parent OR CASE parent
    WHEN 'customers' THEN domain IN ('accounts', 'product_events', 'kyc_applications')
    WHEN 'accounts' THEN domain = 'transactions' OR domain = 'product_events' AND {is_present("parent_id")}
    WHEN 'merchants' THEN domain = 'transactions' AND {is_present("parent_id")} END"""


def count_references(
    records: DataFrame, batch_key: Sequence[str], **owner_aggregates: str
) -> DataFrame:
    """Count the referencing records from each domain, grouped by batch, `parent` domain and `parent_id`.

    `records` needs the batch key, `domain`, the three parent ids and a `position` within the source object.
    `owner_aggregates` are extra aggregates over the same counts split by `owner`, the customer id that a record
    pairs with an account id.
    """
    keys = [*batch_key, "parent", "parent_id"]
    counts_by_owner = summarise(
        records.selectExpr(*batch_key, "domain", "position", _REFERENCES_EXPR).filter(
            _IS_RELEVANT
        ),
        [*keys, "owner"],
        **{domain.name: f"count_if(domain = '{domain.name}')" for domain in DOMAINS},
        last_account_position="max(IF(domain = 'accounts', position, NULL))",
    )
    return summarise(
        counts_by_owner,
        keys,
        **{domain.name: f"sum({domain.name})" for domain in DOMAINS},
        **owner_aggregates,
    )


def orphan_count_expr(child: Domain, parent: Domain) -> str:
    """Build an aggregate over `count_references` output that counts child records with no parent in the batch."""
    return total(
        child.name,
        f"parent = '{parent.name}' AND (parent_id IS NULL OR {parent.name} = 0)",
    )
