"""Readers for landed requests, the event log, delivery records, sync state and log files.

Every reader applies a fixed schema, so a missing column fails loudly (an
absent `user` column would otherwise resolve to the current_user() function)
and Parquet scans prune to the columns a job selects.
"""

from signalyard.sources.tables import (
    SCHEMAS,
    read_table,
    table_location,
)

__all__ = ["SCHEMAS", "read_table", "table_location"]
