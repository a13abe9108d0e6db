"""Landed CSV ingestion: header binding, quoting, short records, audit and exactly-once runs."""

from __future__ import annotations

import datetime as dt
import io
import os

import pandas as pd
import pytest

from orderlens.columns import LANDED_HEADERS
from orderlens.functions.missing import NA_TOKENS
from orderlens.plans.ingest import IncrementalIngester, ingest_landed_csv
from orderlens.session import new_path
from orderlens.sources import landed
from orderlens.streaming.files import start_landed_csv

from comparing import data_root

HEADERS = list(LANDED_HEADERS)
LANDED_SCHEMA = "file_id bigint, file_name string, landed_at timestamp_ntz, encoding string, content binary"


def _record(i: int) -> dict[str, str]:
    """A made-up order line for the tests, as CSV text fields."""
    row = {h: f"text {i}" for h in HEADERS}
    row.update({
        "Days for shipping (real)": str(i % 6), "Days for shipment (scheduled)": "4",
        "Benefit per order": "1.5", "Sales per customer": "20.25", "Late_delivery_risk": "1",
        "Customer Id": str(1000 + i), "Order Id": str(5000 + i), "Order Item Id": str(9000 + i),
        "Order Item Discount Rate": "0.05", "Order Item Product Price": "10.5",
        "Order Item Quantity": "2", "Sales": "21.0", "Order Item Total": "19.95",
        "Order Profit Per Order": "-3.25", "Product Card Id": "77",
        "order date (DateOrders)": "1/2/2023 10:05", "shipping date (DateOrders)": "1/5/2023 8:00",
    })
    return row


def _csv(headers: list[str], rows: list[list[str]], eol: str) -> bytes:
    def quote(v: str) -> str:
        if any(ch in v for ch in ',"\r\n'):
            return '"' + v.replace('"', '""') + '"'
        return v

    lines = [",".join(quote(h) for h in headers)] + [",".join(quote(v) for v in r) for r in rows]
    return (eol.join(lines) + eol).encode("latin-1")


def _files():
    """Made-up deliveries: plain, reordered with CRLF, odd fields and a short record, a redelivery."""
    plain = [[_record(i)[h] for h in HEADERS] for i in range(3)]
    order = list(reversed(HEADERS))
    reordered = [[_record(10 + i)[h] for h in order] for i in range(2)]
    odd = _record(20)
    odd["Product Description"] = 'says "hi", then\nbreaks a line'
    odd["Customer City"] = "  São Paulo "
    odd["Market"] = "NA"
    odd["Order Region"] = ""
    odd["Sales"] = "not a number"
    short = [_record(21)[h] for h in HEADERS][:-2]
    odd_rows = [[odd[h] for h in HEADERS], short]
    day1, day2 = dt.datetime(2025, 1, 1, 9), dt.datetime(2025, 1, 2, 9)
    return [
        (1, "export_a.csv", day1, "latin-1", _csv(HEADERS, plain, "\n")),
        (2, "export_b.csv", day1 + dt.timedelta(hours=1), "latin-1", _csv(order, reordered, "\r\n")),
        (3, "export_c.csv", day2, "latin-1", _csv(HEADERS, odd_rows, "\n")),
        (4, "export_a.csv", day2 + dt.timedelta(hours=1), "latin-1", _csv(HEADERS, plain, "\n")),
    ]


def _brute_force(files) -> list[tuple]:
    """Parse each file with pandas, bind by header, and type the fields."""
    types = dict(landed.RECORDS_SCHEMA.replace(", ", ",").split(",")[i].split(" ", 1) for i in range(31))
    out = []
    for file_id, _, _, _, content in files:
        frame = pd.read_csv(io.BytesIO(content), encoding="latin-1", dtype=str, keep_default_na=False)
        for n, rec in enumerate(frame.to_dict("records"), start=1):
            row = [file_id, n]
            for h, col in LANDED_HEADERS.items():
                v = rec.get(h)
                v = None if v is None or v in NA_TOKENS or (isinstance(v, float)) else v
                if v is not None and types[col] != "string":
                    try:
                        v = float(v) if types[col] == "double" else int(v)
                    except ValueError:
                        v = None
                row.append(v)
            out.append(tuple(row))
    return out


def test_parse_binds_by_header_and_keeps_text(spark):
    files = _files()
    df = spark.createDataFrame(files, LANDED_SCHEMA)
    got = sorted(tuple(r) for r in landed.typed_records(landed.parse_files(df)).collect())
    assert got == sorted(_brute_force(files))
    by_key = {(r[0], r[1]): r for r in got}
    cols = ["file_id", "record_no", *landed.RECORD_COLUMNS]
    odd = dict(zip(cols, by_key[(3, 1)]))
    assert odd["product_description"] == 'says "hi", then\nbreaks a line'
    assert odd["customer_city"] == "  São Paulo "
    assert odd["market"] is None and odd["order_region"] is None and odd["sales"] is None
    short = dict(zip(cols, by_key[(3, 2)]))
    assert short["shipping_date"] is None and short["shipping_mode"] is None
    assert short["product_description"] is not None


def test_irregular_files(spark):
    # Made-up files: nothing, a header alone, blank lines, a foreign header, records of every width.
    first, second = HEADERS[0], HEADERS[7]
    contents = [
        b"",
        f"{first},{second}".encode(),
        f"\r\n{second},{first}\r\n\r\nx,y\r\n\r\n".encode(),
        b"a,b\n1,2\n",
        f'{first},{second}\n1\n"2","é ""q""",3\n"3\n4",nan\n5,6'.encode("latin-1"),
    ]
    rows = spark.createDataFrame(list(enumerate(contents)), "file_id int, content binary")
    found = landed.parse_files(rows.withColumn("file_id", rows.file_id.cast("bigint"))).where("record_no > 0")
    values = ["file_id", "record_no", "n_fields", "header_width", LANDED_HEADERS[first], LANDED_HEADERS[second]]
    assert sorted(tuple(r) for r in found.select(*values).collect()) == [
        (2, 1, 2, 2, "y", "x"),
        (3, 1, 2, 2, None, None),
        (4, 1, 1, 2, "1", None),
        (4, 2, 3, 2, "2", 'é "q"'),
        (4, 3, 2, 2, "3\n4", None),
        (4, 4, 2, 2, "5", "6"),
    ]


def test_audit_counts_per_file(spark):
    df = spark.createDataFrame(_files(), LANDED_SCHEMA)
    rows = {r.file_id: r for r in landed.file_audit(df).collect()}
    assert [rows[i].n_records for i in (1, 2, 3, 4)] == [3, 2, 2, 3]
    assert rows[3].n_short == 1 and rows[1].n_short == 0
    # The odd record has three missing cells, the short one two.
    assert rows[3].n_missing_cells == 5
    assert all(r.header_ok for r in rows.values())
    assert [rows[i].redelivered for i in (1, 2, 3, 4)] == [False, False, False, True]


def test_full_ingest_writes_records(spark):
    df = spark.createDataFrame(_files(), LANDED_SCHEMA)
    got = ingest_landed_csv(df, new_path(spark, "records"))
    assert got.count() == 10


def test_incremental_runs_are_exactly_once(spark):
    files = _files()
    expected = sorted(r for r in _brute_force(files) if r[0] != 4)
    state = new_path(spark, "ingest")
    ingester = IncrementalIngester(spark, state)
    # First only the files of day one have landed; the run takes one landing day.
    first_day = spark.createDataFrame(files[:2], LANDED_SCHEMA)
    assert ingester.run(first_day, max_days=1).count() == 5
    # A stop after writing a batch but before its commit leaves no visible rows.
    everything = spark.createDataFrame(files, LANDED_SCHEMA)
    plan = ingester._plan(everything)
    stray = landed.typed_records(landed.parse_files(everything.where("file_id = 3")))
    stray.write.parquet(os.path.join(state, "records", "batch=20250102-uncommitted"))
    assert sorted(plan.where("accepted").select("file_id").toPandas()["file_id"]) == [3]
    got = sorted(tuple(r) for r in ingester.run(everything).collect())
    assert got == expected
    # A rerun with nothing new changes nothing.
    assert sorted(tuple(r) for r in ingester.run(everything).collect()) == expected
    ledger = {r.file_id: r.accepted for r in ingester.ledger().collect()}
    assert ledger == {1: True, 2: True, 3: True, 4: False}


def test_landed_table_matches_pandas(spark):
    path = os.path.join(data_root(), "sf0.001", "landed_files.parquet")
    if not os.path.exists(path):
        pytest.skip("no landed files")
    table = pd.read_parquet(path)
    files = [(r.file_id, r.file_name, r.landed_at, r.encoding, bytes(r.content)) for r in table.itertuples()]
    df = spark.read.parquet(path)
    got = sorted(tuple(r) for r in ingest_landed_csv(df, new_path(spark, "records")).collect())
    expected = sorted(_brute_force(files))
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert all(a == b or (isinstance(a, float) and abs(a - b) < 1e-9) for a, b in zip(g, e)), (g, e)


def test_stream_takes_each_file_once_over_restarts(spark):
    files = _files()
    source, state, checkpoint = (new_path(spark, name) for name in ("deliveries", "state", "checkpoint"))

    def run(checkpoint: str) -> None:
        deliveries = spark.readStream.schema(LANDED_SCHEMA).parquet(source)
        start_landed_csv(deliveries, state, checkpoint).awaitTermination()

    for part in (files[:1], files[1:3], files[3:]):
        spark.createDataFrame(part, LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        run(checkpoint)
    ingester = IncrementalIngester(spark, state)
    expected = sorted(_brute_force(files[:3]))
    assert sorted(tuple(r) for r in ingester.records().collect()) == expected
    # A stream that lost its checkpoint reads every file again and adds nothing.
    run(new_path(spark, "checkpoint"))
    assert sorted(tuple(r) for r in ingester.records().collect()) == expected
