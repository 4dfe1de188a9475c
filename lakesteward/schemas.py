"""Names and declared schemas of the warehouse tables. Timestamps are UTC, stored without a time zone."""

LEDGER_TABLE = "file_hashes"
COMPANY_LEDGERS_TABLE = "company_ledgers"
HISTORY_TABLE = "dim_collection_history"
METADATA_TABLE = "table_metadata"

MANIFEST = "name string, size_bytes bigint, created_at timestamp_ntz"

LAKE_OBJECTS = f"{MANIFEST}, content binary"

LEDGER = "collection_name string, file_name string, file_hash string, processed_at timestamp_ntz"

COMPANY_LEDGERS = f"company string, {LEDGER}"

INGESTION_PLANS = """
    name string, file_name string, file_hash string, status string, destination string,
    mtime bigint, run_date timestamp_ntz"""

INGESTION_MOVES = """
    name string, file_hash string, destination string,
    outcome string, mtime bigint, error string, run_date timestamp_ntz"""

DELETIONS = "name string, outcome string, error string, run_date timestamp_ntz"

DELIVERIES = (
    "extract_id bigint, sheet string, payload string, extracted_at timestamp_ntz"
)

ENVIRONMENTAL = """
    hash string, year bigint, company string,
    carbon_emissions double, energy_mwh double, water_m3 double, renewable_pct double,
    processed_at timestamp_ntz, last_updated_at timestamp_ntz"""

FINANCIALS = """
    hash string, year bigint, company string,
    currency string, revenue double, net_income double, total_assets double,
    processed_at timestamp_ntz"""

HISTORY = """
    collection_name string, company string, total_files bigint, total_companies bigint, last_hash string,
    valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"""

TABLE_METADATA = """
    table_id string, dataset string, name string, row_count bigint, size_bytes bigint,
    schema_columns array<struct<field_name: string, field_type: string>>,
    modified timestamp_ntz, description string, base_table_id string"""

MAINTENANCE_LOG = """
    run_id string, run_date timestamp_ntz, duplicates_found bigint, scd_changes bigint, scd1_applied bigint,
    snapshots_count bigint, tables_checked bigint, status string"""

CATALOG = """
    catalog_id string, layer string, object_name string, object_type string, classification string,
    row_count bigint, size_mb double, schema_fields bigint, last_updated timestamp_ntz,
    description string, owner string"""
