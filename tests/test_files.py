"""CSV partition files: exact round trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from starshrink.sources.split_files import read_split_csv, write_split_csv
from starshrink.sources.tables import ANALYSIS_SCHEMA


def test_split_csv_round_trip_keeps_text_exactly(spark):
    # Made-up titles with quotes, commas, delimiters, accents and edge spaces.
    rows = [(1, 2, 3.5, 994075200, 'Say "Hi", Then (1999)', " Drama | Comedy ", dt.datetime(2002, 1, 1)),
            (3, 4, 4.0, 962496000, "Niño::Two (2001)", "", dt.datetime(2001, 1, 1)),
            (5, 6, 1.0, 1, None, None, None)]
    df = spark.createDataFrame(rows, ANALYSIS_SCHEMA)
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "train")
    write_split_csv(df, folder)
    back = sorted(tuple(r) for r in read_split_csv(spark, folder).collect())
    assert back == sorted(rows)
    text = "".join(open(os.path.join(folder, f), encoding="utf-8").read() for f in os.listdir(folder)
                   if f.endswith(".csv"))
    assert "2002-01-01T00:00:00Z" in text and "NA" in text
