"""Readers: export tables, XML dump lines (plain or gzip), keyed text, reading CSV lines and the
activity report."""

from forumkit.sources.tables import read_table
from forumkit.sources.xml_dump import read_xml_dump_text, scan_xml_rows
from forumkit.sources.keyed_text import read_keyed_text, split_keyed_lines
from forumkit.sources.readings import parse_reading_lines, read_reading_csv
from forumkit.sources.activity_report import parse_activity_report, read_activity_report
from forumkit.sources.xml_tables import comments_from_dump, users_from_dump, write_export_tables

__all__ = ["read_table", "read_xml_dump_text", "scan_xml_rows", "read_keyed_text",
           "split_keyed_lines", "parse_reading_lines", "read_reading_csv",
           "parse_activity_report", "read_activity_report", "comments_from_dump",
           "users_from_dump", "write_export_tables"]
