"""Archive ingest checked against a plain-Python reading of the same ZIP files."""

from __future__ import annotations

import datetime as dt
import io
import os
import re
import zipfile

import duckdb
import pytest
from isotherm.schema import ARCHIVE_FILES

LINE_BREAK = re.compile(r"\r\n|\r|\n")


def python_members(data_dir: str):
    rows = duckdb.sql(f"SELECT path, modified_at, content FROM '{data_dir}/archive_files.parquet'").fetchall()
    out = []
    for path, modified, blob in rows:
        with zipfile.ZipFile(io.BytesIO(blob)) as z:
            for info in z.infolist():
                if not info.is_dir():
                    out.append((path, modified, info.filename, z.read(info)))
    return out


def python_lines(content: bytes) -> list[str]:
    parts = LINE_BREAK.split(content.decode("utf-8", errors="ignore"))
    if parts and parts[-1] == "":
        parts = parts[:-1]
    return parts


def python_staid(member: str):
    stem = os.path.splitext(member[9:])[0]
    try:
        return int(stem)
    except ValueError:
        return None


def _python_new_rows(data_dir: str):
    loaded = set(duckdb.sql(f"SELECT DISTINCT staid, element FROM '{data_dir}/daily_temp.parquet'").fetchall())
    first = {}
    for p, modified, m, c in python_members(data_dir):
        if not re.match(r"^(TN|TG|TX)_STAID[0-9]+\.txt$", m):
            continue
        if m not in first or (modified, p) < (first[m][0], first[m][1]):
            first[m] = (modified, p, c)
    rows = []
    for m, (_, _, c) in first.items():
        if (python_staid(m), m[:2]) in loaded:
            continue
        for i, line in enumerate(python_lines(c), start=1):
            if i > 21 and line.strip():
                fields = [f.strip() for f in line.split(",")] + [None] * 5

                def num(x):
                    return int(x) if x is not None and re.fullmatch(r"[+-]?[0-9]+", x) else None

                rows.append((m[:2], *[num(fields[k]) for k in range(5)]))
    return rows


def _made_up_archive() -> bytes:
    """A small archive made up for this test, with the oddities deliveries can have."""
    preamble = "header line\n" + "\n" * 5 + "\n".join(f"note {i}" for i in range(14)) + "\n"
    assert len(preamble.splitlines()) == 20
    good = (preamble + "STAID, SOUID,    DATE,   TX, Q_TX\n"
            "     7,    70,20200101,  120,    0\n\n"
            "     7,    70,20200230,  130,    0\n"
            "     8,    70,20200102,  -45,    7\n"
            "     7,    70,2020010x,  -45,    0\n"
            "     7,    70,20200103\n")
    crlf = (preamble.replace("\n", "\r\n").encode()
            + b"STAID,SOUID,DATE,TX,Q_TX\r\n     9,   90,20200101,  -9999,    9\r\n")
    bad_byte = b"bad \xff byte\n" + preamble.encode()[len("header line\n"):] + b"STAID,SOUID,DATE,TX,Q_TX\n    10,  100,20200101,   50,    0"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("TX_STAID000007.txt", good)
        z.writestr("TX_STAID000009.txt", crlf)
        z.writestr("TX_STAID000010.txt", bad_byte)
        z.writestr("TX_STAID000011.txt", "too short\n")
        z.writestr("elements.txt", "TX maximum temperature\n")
        z.writestr("sub/", "")
    return buf.getvalue()


@pytest.fixture()
def made_up_archives(spark):
    blob = _made_up_archive()
    when = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [("incoming/tx/a.zip", when, len(blob), blob), ("incoming/tx/a_again.zip", when, len(blob), blob)], ARCHIVE_FILES
    )


def test_station_listing_lines_and_header_names(spark, tiny_dir):
    from isotherm.plans import steps

    want_lines, want_headers = [], set()
    for p, _, m, c in python_members(tiny_dir):
        if os.path.basename(m) != "stations.txt":
            continue
        lines = python_lines(c)
        want_headers.add((p, tuple(n.strip() for n in lines[17].split(","))))
        if re.search(r"(^|/)tg/", p):
            want_lines += [(p, i) for i, line in enumerate(lines, start=1) if i > 18 and line.strip()]
    got_lines = sorted((r.path, r.line_no) for r in steps.scan_stations(spark, tiny_dir).collect())
    assert got_lines == sorted(want_lines)
    got_headers = {(r.path, tuple(r.names)) for r in steps.trim_column_names(spark, tiny_dir).collect()}
    assert got_headers == want_headers
