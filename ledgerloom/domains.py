"""The six data domains ingested from the bank's source systems."""

from dataclasses import dataclass

from ledgerloom.errors import InvalidRequest


@dataclass(frozen=True)
class Domain:
    name: str
    id_field: str
    raw_id_column: str
    raw_id_prefix: str
    # Format of numbered IDs: a one-letter prefix and a minimum digit count.
    id_letter: str | None = None
    id_digits: int | None = None
    # Whether the raw table also stores the business ID in a dedicated column.
    has_id_column: bool = False

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def staging_model(self) -> str:
        return f"stg_{self.name}"

    def id_pattern(self, max_digits: int | None = None) -> str:
        return f"{self.id_letter}[0-9]{{{self.id_digits},{max_digits or ''}}}"


CUSTOMERS = Domain(
    "customers",
    "customer_id",
    "raw_customer_id",
    "raw_cust_",
    "C",
    5,
    has_id_column=True,
)
ACCOUNTS = Domain("accounts", "account_id", "raw_account_id", "raw_acct_", "A", 6)
MERCHANTS = Domain(
    "merchants",
    "merchant_id",
    "raw_merchant_id",
    "raw_mer_",
    "M",
    6,
    has_id_column=True,
)
TRANSACTIONS = Domain(
    "transactions", "transaction_id", "raw_transaction_id", "raw_txn_"
)
PRODUCT_EVENTS = Domain("product_events", "event_id", "raw_product_event_id", "raw_pe_")
KYC_APPLICATIONS = Domain(
    "kyc_applications", "kyc_application_id", "raw_kyc_application_id", "raw_kyc_"
)

# In dependency order: parent domains precede their children.
DOMAINS = (
    CUSTOMERS,
    ACCOUNTS,
    MERCHANTS,
    TRANSACTIONS,
    PRODUCT_EVENTS,
    KYC_APPLICATIONS,
)

# The core domains required for financial transactions.
LEDGER_DOMAINS = (CUSTOMERS, ACCOUNTS, TRANSACTIONS)

NUMBERED_DOMAINS = (CUSTOMERS, ACCOUNTS, MERCHANTS)


def domain_named(name: str) -> Domain:
    for domain in DOMAINS:
        if domain.name == name:
            return domain
    raise InvalidRequest(
        f"unknown domain {name!r}; choose from {', '.join(d.name for d in DOMAINS)}"
    )
