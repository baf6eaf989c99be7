"""Table readers, CSV sources and sinks, and the shared work folder."""
from meteoflow.sources.tables import (
    READINGS_COLUMNS,
    load_table,
    readings,
    regions,
    station_pairs,
    stations,
    table_path,
    uploads,
)
from meteoflow.sources.workspace import ensure_checkpoint_dir, fresh_dir, shared_root

__all__ = [
    "READINGS_COLUMNS",
    "ensure_checkpoint_dir",
    "fresh_dir",
    "load_table",
    "readings",
    "regions",
    "shared_root",
    "station_pairs",
    "stations",
    "table_path",
    "uploads",
]
