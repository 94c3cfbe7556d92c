import datetime
import io
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablescope.plans import files as plans
from tablescope.sources import blobs as bl
from tablescope.sources import fileparse
from tests.oracle import assert_same, duck

CASES = [
    (plans.read_dataset, plans.READ_DATASET_SQL),
    (plans.file_manifest, plans.FILE_MANIFEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_file_jobs_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder, sql))


T0 = datetime.datetime(2024, 5, 1, 12, 0, 0)


def _blobs(spark, files):
    rows = [(p, T0, len(c), bytearray(c)) for p, c in files.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")


def _parquet_bytes(table):
    buf = io.BytesIO()
    pq.write_table(table, buf)
    return buf.getvalue()


def _pdf(pages, compress=False):
    """A minimal PDF whose pages show the given lines (made up for the test)."""
    objs = ["<< /Type /Catalog /Pages 2 0 R >>", None]
    kids = []
    for lines in pages:
        body = "BT /F1 11 Tf 72 760 Td 14 TL\n" + "".join(f"({ln}) Tj T*\n" for ln in lines) + "ET"
        data = body.encode("latin-1")
        extra = ""
        if compress:
            data = zlib.compress(data)
            extra = " /Filter /FlateDecode"
        page_id = len(objs) + 1
        objs.append(f"<< /Type /Page /Parent 2 0 R /Contents {page_id + 1} 0 R >>")
        objs.append((f"<< /Length {len(data)}{extra} >>\nstream\n", data))
        kids.append(f"{page_id} 0 R")
    objs[1] = f"<< /Type /Pages /Kids [{' '.join(kids)}] /Count {len(kids)} >>"
    out = b"%PDF-1.4\n"
    for i, o in enumerate(objs, start=1):
        if isinstance(o, tuple):
            out += f"{i} 0 obj\n{o[0]}".encode() + o[1] + b"\nendstream\nendobj\n"
        else:
            out += f"{i} 0 obj\n{o}\nendobj\n".encode()
    return out + b"trailer\n<< /Root 1 0 R >>\n%%EOF\n"


@pytest.fixture(scope="module")
def files(spark):
    # Files made up for the test; several are deliberately truncated or corrupted.
    good = _parquet_bytes(pa.table({"value": [1.0, None, float("nan")], "label": [1.0, 2.0, 3.0]}))
    return _blobs(spark, {
        "u/semi.csv": b'a;b\n1;"x;y"\n2;z\n',
        "u/comma.CSV": '﻿a,b,c\r\n1,"q ""x"", y",\r\n\r\n2,"multi\nline"\n3\n'.encode(),
        "u/tab.txt": b"a\tb\n1\t2\n",
        "u/ragged.csv": b"a,b\n1,2,3\n",
        "u/empty.csv": b"",
        "u/notes.txt": b"a\n\nb\r\nc\rd\n",
        "u/bad.txt": b"caf\xe9\n",
        "u/lines.json": b'{"timestamp": "2024-01-01", "value": 1, "feature1": true}\nnot json\n[1]\n',
        "u/array.json": b'[{"value": 2.5, "transactions": "a,b"}, 3]',
        "u/junk.json": b"junk\n",
        "u/good.parquet": good,
        "u/cut.parquet": good[: len(good) // 2],
        "u/zero.parquet": b"",
        "u/doc.pdf": _pdf([["Hello", "  ", "World"], ["Second page"]] + [[f"p{i}"] for i in range(3, 7)], True),
        "u/cut.pdf": _pdf([["x"]])[:-8],
        "u/noise.pdf": b"\x00\x01garbage",
        "u/thing": b"\x00\xff",
    })


def test_scan_csv(files):
    rows = {(r.path, r.record_no, r.column_name): r.value for r in bl.scan_csv(files).collect()}
    assert rows[("u/comma.CSV", 1, "b")] == 'q "x", y' and rows[("u/comma.CSV", 1, "c")] is None
    assert rows[("u/comma.CSV", 2, "b")] == "multi\nline"
    assert rows[("u/comma.CSV", 3, "b")] is None and rows[("u/comma.CSV", 3, "a")] == "3"
    assert rows[("u/semi.csv", 2, "a;b")] == "2;z"
    assert ("u/ragged.csv", 1, "b") in rows and not any(k[0] == "u/empty.csv" for k in rows)


def test_scan_delimited(files):
    got = {r.path: (r.delimiter, r.columns, r.rows) for r in bl.scan_delimited(files).collect()}
    assert got["u/semi.csv"] == (";", 2, 2)
    assert got["u/tab.txt"] == ("\t", 2, 1)
    assert got["u/comma.CSV"] == (None, 1, 3)
    assert got["u/notes.txt"] == (None, 1, 5)
    assert got["u/empty.csv"] == (None, 0, 0)


def test_scan_text_lines(files):
    got = [(r.line_number, r.value) for r in bl.scan_text(files).where("path = 'u/notes.txt'").orderBy("line_number").collect()]
    assert got == [(1, "a"), (2, ""), (3, "b"), (4, "c"), (5, "d")]
    bad = bl.scan_text(files).where("path = 'u/bad.txt'").collect()
    assert [r.value for r in bad] == ["caf�"]


def test_scan_json(files):
    got = {(r.path, r.record_no): r for r in bl.scan_json(files).collect()}
    first = got[("u/lines.json", 1)]
    assert not first.corrupt and first.timestamp == "2024-01-01" and first.value == 1.0 and first.feature1 is None
    assert got[("u/lines.json", 2)].corrupt and got[("u/lines.json", 3)].corrupt
    assert got[("u/array.json", 1)].transactions == "a,b" and got[("u/array.json", 2)].corrupt
    assert got[("u/junk.json", 1)].corrupt


def test_scan_parquet_reads_only_complete_files(files):
    got = sorted(bl.scan_parquet(files).collect(), key=lambda r: r.row_number)
    assert [r.path for r in got] == ["u/good.parquet"] * 3
    assert got[1].value is None and got[2].value != got[2].value and got[0].feature1 is None


def test_scan_errors(files):
    got = {r.path: r.error for r in bl.scan_errors(files).collect()}
    assert got == {"u/cut.parquet": "parquet", "u/zero.parquet": "parquet", "u/cut.pdf": "pdf",
                   "u/noise.pdf": "pdf", "u/junk.json": "json"}
    assert all(len(r.message) <= 100 for r in bl.scan_errors(files).collect())


def test_validate_files(files):
    got = {r.path: (r.format, r.valid, r.rows, r.columns) for r in bl.validate_files(files).collect()}
    assert got["u/comma.CSV"] == ("csv", True, 3, 3)
    assert got["u/ragged.csv"] == ("csv", False, None, None)
    assert got["u/empty.csv"] == ("csv", False, None, None)
    assert got["u/notes.txt"] == ("txt", True, 4, None)
    assert got["u/array.json"] == ("json", False, None, None)
    assert got["u/good.parquet"] == ("parquet", True, 3, 2)
    assert got["u/cut.parquet"][1] is False
    assert got["u/doc.pdf"] == ("pdf", True, 0, 0) and got["u/thing"] == ("", True, 0, 0)


def test_pdf_lines_first_five_pages(files):
    lines = bl.scan_pdf_lines(files)
    assert lines.where("path <> 'u/doc.pdf'").count() == 0
    got = [(r.line_number, r.text) for r in lines.orderBy("line_number").collect()]
    assert got == [(0, "Hello"), (1, "World"), (2, "Second page"), (3, "p3"), (4, "p4"), (5, "p5")]


def test_profile_uploaded_csv(files):
    got = {(r.path, r.column_name): r for r in bl.profile_uploaded_csv(files).collect()}
    a = got[("u/comma.CSV", "a")]
    assert (a.rows, a.null_count, a.unique_values, a.numeric, a.min_value, a.max_value) == (3, 0, 3, True, 1.0, 3.0)
    b = got[("u/comma.CSV", "b")]
    assert (b.null_count, b.numeric, b.min_value) == (1, False, None)


def test_registered_scans_run_on_stored_files(spark, sf):
    for job in (plans.scan_csv, plans.scan_delimited, plans.scan_json, plans.scan_text, plans.scan_parquet,
                plans.scan_pdf_lines, plans.scan_errors, plans.validate_files, plans.profile_uploaded_csv):
        job(spark, sf).count()
    assert plans.scan_pdf_lines(spark, sf).count() > 0
    assert plans.scan_parquet(spark, sf).count() > 0


def test_jobs_run_on_a_folder_of_files(spark, scratch):
    import os
    folder = os.path.join(scratch, "landing", "deep")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.CSV"), "wb") as fh:
        fh.write(b"x,y\n1,2\n")
    with open(os.path.join(folder, "b.pdf"), "wb") as fh:
        fh.write(_pdf([["Line one", "Line two"]]))
    listing = bl.read_stored_files(spark, os.path.join(scratch, "landing"))
    manifest = {r.filename: (r.extension, r.admitted) for r in bl.file_manifest(listing).collect()}
    assert manifest == {"a.CSV": ("csv", True), "b.pdf": ("pdf", True)}
    assert bl.scan_csv(listing).count() == 2
    assert [r.text for r in bl.scan_pdf_lines(listing).orderBy("line_number").collect()] == ["Line one", "Line two"]


def test_custom_page_decoder(files):
    # A made-up decoder that reports one fixed page for any PDF.
    def decoder(data, max_pages):
        yield "first\n\nsecond"
    got = [r.text for r in bl.scan_pdf_lines(files, decoder=decoder).where("path = 'u/doc.pdf'")
           .orderBy("line_number").collect()]
    assert got == ["first", "second"]


def test_content_kinds(files):
    got = {r.path: (r.kind, r.matches) for r in bl.content_kinds(files).collect()}
    assert got["u/good.parquet"] == ("parquet", True)
    assert got["u/cut.parquet"][1] is False
    assert got["u/zero.parquet"] == ("empty", True)
    assert got["u/doc.pdf"] == ("pdf", True) and got["u/noise.pdf"] == ("binary", False)
    assert got["u/lines.json"] == ("json", True) and got["u/junk.json"] == ("text", False)
    assert got["u/comma.CSV"] == ("text", True) and got["u/thing"][1] is None


def test_content_kinds_on_stored_files(spark, sf):
    from tablescope.plans import files as fplans
    rows = fplans.stored_file_kinds(spark, sf).collect()
    assert len(rows) == spark.read.parquet(f"{sf}/file_blobs.parquet").count()
    assert any(r.matches is False for r in rows) and any(r.matches for r in rows)


def test_odd_json_values_stay_within_their_record():
    # Deliberately odd JSON made for this test: half a surrogate pair, a huge integer, deep nesting.
    lines = ['{"timestamp": "\\ud800x", "value": 1}', '{"value": 1' + "0" * 400 + "}", "[" * 100_000, '{"value": 2}']
    rows = list(fileparse.json_rows("p", "\n".join(lines).encode()))
    assert [(r[2], r[3], r[4]) for r in rows] == [(False, "�x", 1.0), (False, None, None), (True, None, None), (False, None, 2.0)]
    assert fileparse.read_error("json", ("[" * 100_000).encode()) is not None
