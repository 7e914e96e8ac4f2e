"""Readers: Parquet tables, text and CSV files, JDBC, message topics."""

from tidepool.sources.tables import read_table
from tidepool.sources.files import read_text, read_csv, read_sequence_file, watch_files, from_rows, sequence
from tidepool.sources.jdbc import read_jdbc
from tidepool.sources.topics import read_topic, read_topic_json

__all__ = ["read_table", "read_text", "read_csv", "read_sequence_file", "watch_files", "from_rows",
           "sequence", "read_jdbc", "read_topic", "read_topic_json"]
