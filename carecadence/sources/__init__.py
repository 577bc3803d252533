"""Source tables: declared schemas, reading, and the versioned report store."""

from carecadence.sources.reader import Sources, read_source
from carecadence.sources.schemas import SOURCE_SCHEMAS

__all__ = ["SOURCE_SCHEMAS", "Sources", "read_source"]
