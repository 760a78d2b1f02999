"""Writers: delimited text, raw records, partitioned and ordered files, stored snapshots."""

from forumkit.sinks.text import (delimited_lines, write_delimited_text, write_lines,
                                 write_raw_records)
from forumkit.sinks.snapshots import AppendTable, SnapshotTable

__all__ = ["delimited_lines", "write_delimited_text", "write_lines",
           "SnapshotTable", "AppendTable"]
