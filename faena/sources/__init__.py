"""Input readers: parquet tables, semicolon CSV, wide sheets and manifests."""

from faena.sources.tables import (
    SCHEMAS, PlanInputs, as_date, distinct_snapshots, latest_snapshot, latest_snapshots, read_table,
    resolve_snapshot, schema_of, snapshot_rows, table_path,
)

__all__ = [
    "SCHEMAS", "PlanInputs", "as_date", "distinct_snapshots", "latest_snapshot", "latest_snapshots", "read_table",
    "resolve_snapshot", "schema_of", "snapshot_rows", "table_path",
]
