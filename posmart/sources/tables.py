"""Names of derived tables. Source table names are defined by their feeds."""

from posmart.sources.feeds import SALES, SNAPSHOT_FEEDS

STAGED_SALES = SALES.table
PRODUCT_MASTER = "jan"
MEMBER_MASTER = "member"
ID_MAP = "old_new_id"
FACT = "transaction"
INVALID_SALES = "transaction_unreadable"
SUMMARY = "transaction_summary"
WIDE = "transaction_wide"
PRODUCT_HISTORY = "jan_history"
STORE_DAY_SKETCHES = "store_day_sketches"
REFRESH_LOG = "update"
LOAD_LOG = "load_log"
QUARANTINE = "rejected_records"

# Maintained by the streaming jobs, separately from the tables that the nightly refresh overwrites.
LIVE_PRODUCTS = "jan_live"
LIVE_MEMBERS = "member_live"
LIVE_FACT = "transaction_live"
LIVE_INVALID_SALES = "transaction_live_unreadable"
STORE_DAY_TOTALS = "store_day_totals"
ID_LINKS = "id_links"
CARD_TOTALS = "card_totals"
MEMBER_TOTALS = "member_totals"
HOURLY_JOB_FAILURES = "hourly_job_failures"

# Each of these tables records the version of the source table it was built from.
REBUILT_TABLES = (FACT, INVALID_SALES, SUMMARY, CARD_TOTALS, MEMBER_TOTALS)

# Tables read by dashboards, and therefore included in the daily backup.
REPORTING_TABLES = (
    *(feed.table for feed in SNAPSHOT_FEEDS),
    PRODUCT_MASTER,
    MEMBER_MASTER,
    ID_MAP,
    FACT,
    SUMMARY,
    REFRESH_LOG,
)
