"""Table schemas, loading, versioned snapshot tables and delimited-text export."""

from tillpoint.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
