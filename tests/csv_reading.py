"""Reference parser for CSV exports, built on the standard ``csv`` module and used to verify job output."""

import csv
import io
import re
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from starcast.functions.csv_text import NULL_VALUES
from starcast.sources.csv_feeds import FEEDS, JOIN_KEYS

csv.field_size_limit(10_000_000)


def read_exports(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/csv_files.parquet").to_pylist()


def read_records(csv_text: str | None) -> list[list[str]]:
    return [
        record
        for record in csv.reader(
            io.StringIO((csv_text or "").removeprefix("\ufeff"), newline="")
        )
        if record
    ]


def parse_value(raw_value: str | None, data_type: str):
    if raw_value is None or data_type == "string":
        return raw_value
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", raw_value):
        return None
    if data_type == "double":
        return float(raw_value)
    number = Decimal(raw_value)
    return int(number) if number == int(number) and -(2**31) <= number < 2**31 else None


def read_file(
    feed: str, csv_text: str | None
) -> tuple[str, list[tuple[str, dict, dict]]]:
    """Return the file status and a (status, raw values, typed values) tuple for each record."""
    records = read_records(csv_text)
    if feed not in FEEDS:
        return "unknown_feed", []
    if not records:
        return "empty", []
    header, *records = records
    if not set(FEEDS[feed]) <= set(header):
        return "missing_column", []
    results = []
    for record in records:
        raw_values = {
            name: field
            for name, field in zip(header, record)
            if field not in NULL_VALUES
        }
        values = {
            name: parse_value(raw_values.get(name), data_type)
            for name, data_type in FEEDS[feed].items()
        }
        has_null_key = any(values[key] is None for key in JOIN_KEYS if key in values)
        status = (
            "malformed"
            if len(record) > len(header)
            else "null_key" if has_null_key else "loaded"
        )
        results.append((status, raw_values, values))
    return "loaded", results


def loaded_values(exports: list[dict], feed: str) -> list[dict]:
    parsed_files = [
        read_file(feed, export["csv_text"])[1]
        for export in exports
        if export["feed"] == feed
    ]
    return [
        values
        for records in parsed_files
        for status, _, values in records
        if status == "loaded"
    ]


def write_folder(folder: Path, exports: list[dict]) -> str:
    for export in exports:
        path = folder / export["feed"] / f"{export['file_id']}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((export["csv_text"] or "").encode())
    return str(folder)
