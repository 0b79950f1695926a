"""Column expressions shared by the jobs: entry ids, client times, sizes and text forms.

Everything here builds built-in Spark expressions, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from signalyard.functions.ids import entry_id, id_after, id_at_or_after, id_ms, id_seq, parse_id
from signalyard.functions.sizes import entry_bytes, size_label
from signalyard.functions.text import as_text
from signalyard.functions.times import parse_client_time

__all__ = [
    "as_text",
    "entry_bytes",
    "entry_id",
    "id_after",
    "id_at_or_after",
    "id_ms",
    "id_seq",
    "parse_client_time",
    "parse_id",
    "size_label",
]
