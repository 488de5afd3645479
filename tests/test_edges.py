"""Edge cases of time parsing, key hashing and the CSV landing round trip."""

import datetime as dt
import os
import tempfile

import pytest

from response_mart.functions.keys import surrogate_key, timestamp_key_text
from response_mart.functions.times import parse_dispatch_time
from response_mart.sources import landing

TIMES = [
    ("01/05/2021 12:00:00 AM", dt.datetime(2021, 1, 5, 0, 0)),
    ("01/05/2021 12:00:00 PM", dt.datetime(2021, 1, 5, 12, 0)),
    ("01/05/2021 01:00:00 pm", dt.datetime(2021, 1, 5, 13, 0)),
    ("03/14/2021 02:30:00 AM", dt.datetime(2021, 3, 14, 2, 30)),
    ("1/5/2021 1:02:03 PM", None),
    ("02/30/2021 01:00:00 AM", None),
    ("01/05/2021 13:00:00 PM", None),
    ("2021-01-05T01:00:00", None),
    ("HDR", None),
    ("", None),
    (" 01/05/2021 01:00:00 AM", None),
]


def test_dispatch_time_parsing(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "s string")
    got = [r.t for r in df.select(parse_dispatch_time("s").alias("t")).collect()]
    assert got == [e for _, e in TIMES]


KEYS = [
    (("a", None, "b"), "3626838a3c7fbc94621a1210815b9787"),
    (("a", "", "b"), "3626838a3c7fbc94621a1210815b9787"),
    ((None, None, None), "cfab1ba8c67c7c838db98d666f02a132"),
    ((None,) * 7, "0f6f6b5416a836065f933e4857c31c9a"),
]


@pytest.mark.parametrize("parts,md5", KEYS)
def test_surrogate_key_vectors(spark, parts, md5):
    ddl = ", ".join(f"p{i} string" for i in range(len(parts)))
    df = spark.createDataFrame([parts], ddl)
    assert df.select(surrogate_key(*df.columns)).first()[0] == md5


def test_fact_key_renders_time_with_zone_suffix(spark):
    df = spark.createDataFrame([("1", dt.datetime(2021, 1, 4, 10, 0))], "id string, t timestamp")
    row = df.select(timestamp_key_text("t").alias("k"), surrogate_key("id", timestamp_key_text("t"))).first()
    assert row[0] == "2021-01-04 10:00:00+00"
    assert row[1] == "4e037d36c33a6a5d0658151530592d4a"


# Lines of a made-up export, each with a known landed form (first three fields).
CSV_LINES = [
    ("ID,N,TXT", ("ID", "N", "TXT")),
    ('b,"1,234",  pad  ', ("b", "1,234", "pad")),
    ('c,12.0,""', ("c", "12.0", None)),
    ("d,4", ("d", "4", None)),
    ("e,5,y,extra", ("e", "5", "y")),
    ('f, 6 ,"p, q"', ("f", "6", "p, q")),
    ('g,7,"say ""hi"" x"', ("g", "7", 'say "hi" x')),
    ("h,8,   ", ("h", "8", None)),
    ("i,2147483648,z", ("i", "2147483648", "z")),
    ("", None),
    ("j,+12,Åsa\r", ("j", "+12", "Åsa")),
]


def test_landing_round_trip(spark):
    work = tempfile.mkdtemp(prefix="run-landing-")
    src = os.path.join(work, "export")
    os.makedirs(src)
    with open(os.path.join(src, "extract.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line, _ in CSV_LINES))
    landed = landing.land_source_extract(spark, src, os.path.join(work, "landing"), "2021-02-03")
    got = sorted(tuple(r)[:3] for r in landed.collect())
    assert got == sorted(e for _, e in CSV_LINES if e is not None)
    fourth = {r[0]: r[3] for r in landed.collect()}
    assert fourth["e"] == "extra" and all(v is None for k, v in fourth.items() if k != "e")
    assert os.path.isdir(os.path.join(work, "landing", "ingest_on=2021_02_03"))
    typed = landing.curated_batch(spark, os.path.join(work, "landing"), "2021-02-03")
    assert typed.count() == len([e for _, e in CSV_LINES if e is not None])
    assert {r.ingest_on for r in typed.collect()} == {dt.date(2021, 2, 3)}


INTS = [("12", 12), ("+12", 12), ("-5", -5), ("007", 7), ("12.0", None), ("1,234", None),
        ("2147483647", 2147483647), ("2147483648", None), ("-2147483648", -2147483648),
        ("", None), ("1e3", None)]


def test_strict_integers(spark):
    from response_mart.functions.text import strict_int
    df = spark.createDataFrame([(t,) for t, _ in INTS], "s string")
    assert [r[0] for r in df.select(strict_int("s")).collect()] == [e for _, e in INTS]
