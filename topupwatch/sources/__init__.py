"""Readers for the inputs: broker records, archived log lines, the province
dimension and saved consumer positions."""

from topupwatch.sources.tables import read_table
from topupwatch.sources.messages import (
    MESSAGE_COLUMNS, RECORD_KEY, distinct_records, parse_log_json,
)
from topupwatch.sources.json_lines import LINE_KEY, source_json_lines
from topupwatch.sources.province import source_province_tsv
from topupwatch.sources.offsets import offset_ledger_current, records_from_saved_positions

__all__ = [
    "read_table", "MESSAGE_COLUMNS", "RECORD_KEY", "distinct_records", "parse_log_json",
    "LINE_KEY", "source_json_lines", "source_province_tsv", "offset_ledger_current",
    "records_from_saved_positions",
]
