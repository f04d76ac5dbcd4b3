"""Sources and sinks: Parquet table folders, CSV exports and the warehouse."""

from marketlens.sources.tables import TableFolder

__all__ = ["TableFolder"]
