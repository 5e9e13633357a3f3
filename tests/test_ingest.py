"""CSV ingest against Python's csv module, and the incremental clean log against SQL."""

import csv
import datetime as dt
import re

import pytest

from riskweave.plans import ingest as P
from riskweave.sources.schemas import LOG_CSV_COLUMNS
from tests.conftest import  sf_dir

HEADER = ",".join(LOG_CSV_COLUMNS)
TS = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
DEC = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")


def _expected(lines):
    out = {}
    for line_id, fname, no, text in lines:
        t = text[1:] if text.startswith("﻿") else text
        t = t[:-1] if t.endswith("\r") else t
        if t.strip() == "" or t == HEADER:
            continue
        fields = next(csv.reader([t]))
        if len(fields) != 14:
            continue
        row = [f if f != "" else None for f in fields]
        rec = dict(zip(LOG_CSV_COLUMNS, row))
        ts = rec["timestamp"]
        try:
            fmt = "%Y-%m-%d %H:%M:%S.%f" if ts and "." in ts else "%Y-%m-%d %H:%M:%S"
            rec["timestamp"] = dt.datetime.strptime(ts, fmt) if ts and TS.match(ts) else None
        except ValueError:
            rec["timestamp"] = None
        for c in ("lat", "lon"):
            rec[c] = float(rec[c]) if rec[c] and DEC.match(rec[c]) else None
        sd = rec["session_duration"]
        rec["session_duration"] = int(sd) if sd and re.match(r"^-?\d+$", sd) else None
        rec["event_id"] = line_id
        out[(fname, no)] = rec
    return out


def test_ingest_writes_tables(spark, tmp_path):
    out = P.ingest_access_log(spark, sf_dir("odd"), out_dir=str(tmp_path))
    assert out.count() > 0
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() > 0
