"""Raw sources, staging and the versioned table store."""

from hearthwatch.sources.raw import (
    DELIMITED_SOURCES,
    EVENT_SOURCES,
    NULL_TOKENS,
    SOURCE_COLUMNS,
    SOURCES,
    read_source,
    stage,
    staged_source,
)
from hearthwatch.sources.store import TableStore

__all__ = [
    "DELIMITED_SOURCES",
    "EVENT_SOURCES",
    "NULL_TOKENS",
    "SOURCES",
    "SOURCE_COLUMNS",
    "TableStore",
    "read_source",
    "stage",
    "staged_source",
]
