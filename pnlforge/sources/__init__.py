"""Sources: declared-schema scans of landed tables and prior report files."""

from pnlforge.sources.tables import Landed, read_table

__all__ = ["Landed", "read_table"]
