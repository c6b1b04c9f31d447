"""Naive single-machine reference implementations for verifying Spark logic that SQL cannot express."""

import io
import math
import re
import zipfile
import zlib
from collections import Counter, defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from bidledger.schema import AMOUNT, INT, RAW_COLUMNS, TEXT


def is_blank(text):
    return all(character <= " " for character in text)


def read_record(text, start=0):
    """Parse the record at ``start`` character by character and return its fields and end offset."""
    fields, pos = [], start
    while True:
        field_start = pos
        quoted_value = None
        quote_end = None
        if text[pos : pos + 1] == '"':
            quoted_value, pos = "", pos + 1
            while pos < len(text) and (text[pos] != '"' or text[pos : pos + 2] == '""'):
                quoted_value = quoted_value + text[pos]
                pos = pos + 1 + (text[pos] == '"')
            quote_end = pos = min(pos + 1, len(text))
        while pos < len(text) and text[pos] not in ";\n":
            pos += 1
        fields.append(
            quoted_value
            if quoted_value is not None and is_blank(text[quote_end:pos])
            else text[field_start:pos]
        )
        if text[pos : pos + 1] != ";":
            return fields, pos
        pos += 1


def split(line):
    return read_record(line)[0]


def parse_field(text, column_type):
    if column_type == TEXT:
        return text or None
    try:
        if column_type == INT:
            return (
                int(text)
                if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
                else None
            )
        if column_type == AMOUNT:
            return (
                float(text)
                if text == "NaN" or set(text) <= set("0123456789+-.eE")
                else None
            )
        if re.fullmatch(r"[0-9]{4}", text):
            return datetime(int(text), 1, 1)
        return datetime.fromisoformat(text) if text[4:5] == "-" else None
    except ValueError:
        return None


def parse_record(fields):
    padded = fields + [""] * len(RAW_COLUMNS)
    record = {
        column.name: parse_field(text, column.type)
        for column, text in zip(RAW_COLUMNS, padded)
    }
    year = record["tender_year"] and record["tender_year"].year
    return record | {
        "year": year,
        "final_price": round_to_cents(record["tender_finalprice_eur"]),
    }


def round_to_cents(amount):
    if amount is None or math.isnan(amount) or abs(amount) >= 1e16:
        return None
    return float(Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def export_files(lines):
    """Group non-header lines by file, for files at most one directory below ``country_data``."""
    files = defaultdict(list)
    for line in sorted(lines, key=lambda line: line["line_no"]):
        folders = line["file_path"].split("/")[:-1]
        if (
            folders[:1] == ["country_data"]
            and len(folders) <= 2
            and line["line_no"] > 1
        ):
            files[line["file_path"]].append(line["line_text"])
    return files


def multiline_records(lines):
    """Parse a file's lines into one field list per record, preserving quoted line breaks."""
    text, records, start = "\n".join(lines), [], 0
    while start < len(text):
        fields, end = read_record(text, start)
        if not is_blank(text[start:end]):
            records.append(fields)
        start = end + 1
    return records


def classify_download(download, countries):
    """Return a download's status, its country, and a (name, content) pair for each of its files."""
    country_by_archive = {
        f"data-{row['iso2'].lower()}-csv.zip": row["iso2"].lower() for row in countries
    }
    country = country_by_archive.get(download["archive_name"])
    if download["http_status"] >= 400:
        return "unavailable", country, []
    if country is None:
        return "unlisted", country, []
    try:
        archive = zipfile.ZipFile(io.BytesIO(download["zip_bytes"] or b""))
        return (
            "ok",
            country,
            [
                (e.filename, archive.read(e))
                for e in archive.infolist()
                if not e.is_dir()
            ],
        )
    except (zipfile.BadZipFile, zlib.error):
        return "corrupt", country, []


def latest_members(downloads, countries):
    """Return the latest (archive_id, content) for each (country, member name)."""
    members = {}
    for download in sorted(downloads, key=lambda download: download["archive_id"]):
        _, country, files = classify_download(download, countries)
        members.update(
            {
                (country, name): (download["archive_id"], content)
                for name, content in files
            }
        )
    return members


def archive_records(downloads, countries):
    return [
        parse_record(split(line))
        | {"country": country, "member": name, "archive_id": archive_id}
        for (country, name), (archive_id, content) in latest_members(
            downloads, countries
        ).items()
        if "/" not in name
        for line in re.split(r"\r?\n", content.decode())[1:]
        if not is_blank(line)
    ]


def build_adjacency(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    return neighbours


def connected_components(edges):
    neighbours = build_adjacency(edges)
    component_ids = {}
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            node = frontier.pop()
            if node not in component_ids:
                component_ids[node] = start
                frontier += neighbours[node]
    return component_ids


def k_core(edges, k):
    neighbours = build_adjacency(edges)
    core = set(neighbours)
    while low_degree_nodes := {
        node for node in core if len(neighbours[node] & core) < k
    }:
        core -= low_degree_nodes
    return {node: len(neighbours[node] & core) for node in core}


def pagerank(weights, iterations):
    """Compute each node's PageRank score from a mapping of undirected edges to weights."""
    directed_edges = [
        edge
        for (a, b), weight in weights.items()
        for edge in ((a, b, weight), (b, a, weight))
    ]
    out_weights = Counter()
    for source, _, weight in directed_edges:
        out_weights[source] += weight
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(iterations):
        next_scores = dict.fromkeys(out_weights, 0.15 / len(out_weights))
        for source, target, weight in directed_edges:
            next_scores[target] += 0.85 * scores[source] * weight / out_weights[source]
        scores = next_scores
    return scores
