"""Per-file parsing helpers that run inside Spark tasks on one stored file's bytes.

Each helper turns one file into plain Python rows; the Spark jobs in
``tablescope.sources.blobs`` call them from ``mapInPandas`` over the stored-file
table, so files are parsed in parallel, one task per partition of files, and
everything after parsing (counts, distinct values, joins) is done by Spark.
"""

from __future__ import annotations

import csv
import datetime
import importlib.util
import io
import json
import re
import sys
import zipfile
import zlib

csv.field_size_limit(sys.maxsize)

LONE_RETURN = re.compile(r"\r(?!\n)")
LINE_BREAK = re.compile(r"\r\n|\r|\n")


def decode(data: bytes) -> str:
    """UTF-8 with invalid bytes replaced by U+FFFD and a leading byte-order mark dropped."""
    text = bytes(data).decode("utf-8", errors="replace")
    return text[1:] if text.startswith("﻿") else text


def records(text: str, sep: str = ",") -> list[list[str]]:
    """RFC 4180 records: quote-aware, LF or CRLF ends a record, blank records skipped."""
    lone = None
    if LONE_RETURN.search(text):  # a carriage return by itself is data, which the csv module does not allow for
        lone = next(c for c in map(chr, range(0xE000, 0x110000)) if c not in text)
        text = LONE_RETURN.sub(lone, text)
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=sep, quotechar='"', doublequote=True)
    return [[f.replace(lone, "\r") for f in r] if lone else r for r in reader if r]


def csv_long_rows(path: str, data: bytes):
    """``(path, record_no, column_name, value)`` for every data record and header column.

    Record 0 carries the header alone (value NULL) so files without data records
    still list their columns.  Empty or missing fields are NULL; extra fields are dropped.
    """
    recs = records(decode(data), ",")
    if not recs:
        return
    header = recs[0]
    for name in header:
        yield (path, 0, name, None)
    for no, rec in enumerate(recs[1:], start=1):
        for i, name in enumerate(header):
            value = rec[i] if i < len(rec) else None
            yield (path, no, name, value if value != "" else None)


def detect_delimiter(extension: str, data: bytes):
    """``(delimiter, columns, rows)``: the first of ';', ',', tab giving a steady field count above 1."""
    text = decode(data)
    base = records(text, ",")
    if not base:
        return (None, 0, 0)
    for sep in (";", ",", "\t"):
        recs = base if sep == "," else records(text, sep)
        counts = {len(r) for r in recs}
        if len(counts) == 1 and counts.pop() > 1:
            return (sep, len(recs[0]), len(recs) - 1)
    if extension == "txt":
        return (None, 1, len(text_lines(text)))
    return (None, 1, len(base) - 1)


def text_lines(text: str) -> list[str]:
    """Lines split at LF, CRLF or CR; a final line break does not start another line."""
    if text == "":
        return []
    lines = LINE_BREAK.split(text)
    if lines and lines[-1] == "" and LINE_BREAK.search(text[-2:]):
        lines.pop()
    return lines


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _loads(text: str):
    try:
        return json.loads(text, parse_constant=_reject_constant)
    except RecursionError:
        raise ValueError("nested too deeply") from None


def json_documents(text: str):
    """Records of a JSON file: array elements, one object, or else one per non-blank line.

    Yields ``(ok, value)``: ``ok`` is False for a line that does not parse.
    """
    whole = text.strip()
    if whole:
        try:
            doc = _loads(whole)
        except ValueError:
            doc = None
        else:
            if isinstance(doc, list):
                for el in doc:
                    yield True, el
                return
            if isinstance(doc, dict):
                yield True, doc
                return
    for line in text_lines(text):
        if line.strip() == "":
            continue
        try:
            yield True, _loads(line)
        except ValueError:
            yield False, None


def _number(v):
    try:
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    except OverflowError:  # an integer beyond the range of doubles
        return None


def _string(v):
    # Half of a surrogate pair is no character; it becomes the replacement character.
    return v.encode("utf-16", "surrogatepass").decode("utf-16", "replace") if isinstance(v, str) else None


def json_rows(path: str, data: bytes):
    """``(path, record_no, corrupt, timestamp, value, feature1, feature2, transactions)``."""
    for no, (ok, rec) in enumerate(json_documents(decode(data)), start=1):
        if not ok or not isinstance(rec, dict):
            yield (path, no, True, None, None, None, None, None)
        else:
            yield (path, no, False, _string(rec.get("timestamp")), _number(rec.get("value")),
                   _number(rec.get("feature1")), _number(rec.get("feature2")),
                   _string(rec.get("transactions")))


def read_parquet_bytes(data: bytes):
    """A pyarrow Table for complete Parquet content, else None."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    if len(data) < 12 or data[:4] != b"PAR1" or data[-4:] != b"PAR1":
        return None
    try:
        return pq.read_table(pa.BufferReader(bytes(data)))
    except Exception:
        return None


def json_validity(data: bytes):
    """``(valid, rows, columns)`` for a JSON file: one array of objects, one object, or lines of objects."""
    text = decode(data)
    whole = text.strip()
    if whole:
        try:
            doc = _loads(whole)
        except ValueError:
            doc = None
        if isinstance(doc, dict):
            return True, 1, len(doc)
        if isinstance(doc, list):
            if all(isinstance(el, dict) for el in doc):
                return True, len(doc), len({k for el in doc for k in el})
            return False, None, None
    objects = []
    for line in text_lines(text):
        if line.strip() == "":
            continue
        try:
            rec = _loads(line)
        except ValueError:
            return False, None, None
        if not isinstance(rec, dict):
            return False, None, None
        objects.append(rec)
    if not objects:
        return False, None, None
    return True, len(objects), len({k for o in objects for k in o})


def validate(extension: str, data: bytes):
    """``(valid, rows, columns)`` of one stored file by its extension; never raises."""
    try:
        if extension == "csv":
            recs = records(decode(data), ",")
            if not recs or any(len(r) > len(recs[0]) for r in recs):
                return False, None, None
            return True, len(recs) - 1, len(recs[0])
        if extension == "json":
            return json_validity(data)
        if extension == "txt":
            return True, sum(1 for line in text_lines(decode(data)) if line.strip()), None
        if extension == "parquet":
            table = read_parquet_bytes(data)
            return (False, None, None) if table is None else (True, table.num_rows, table.num_columns)
        if extension == "xlsx":
            try:
                with zipfile.ZipFile(io.BytesIO(bytes(data))) as z:
                    ok = "xl/workbook.xml" in z.namelist()
            except zipfile.BadZipFile:
                ok = False
            return (True, None, None) if ok else (False, None, None)
        return True, 0, 0
    except Exception:
        return False, None, None


def read_error(extension: str, data: bytes):
    """A short message when the file's reader cannot read it, else None."""
    if extension == "parquet":
        if len(data) == 0:
            return "empty file is not a Parquet file"
        return None if read_parquet_bytes(data) is not None else "not a complete Parquet file (bad magic or footer)"
    if extension == "pdf":
        if not bytes(data[:5]) == b"%PDF-":
            return "missing %PDF- header"
        if b"%%EOF" not in bytes(data):
            return "missing %%EOF trailer (truncated PDF)"
        return None
    if extension == "json":
        text = decode(data)
        if not any(line.strip() for line in text_lines(text)):
            return None
        whole = text.strip()
        try:
            if isinstance(_loads(whole), (list, dict)):
                return None
        except ValueError:
            pass
        for line in text_lines(text):
            if line.strip():
                try:
                    if isinstance(_loads(line), dict):
                        return None
                except ValueError:
                    continue
        return "no JSON document or JSON Lines object could be parsed"
    return None


def _cell_text(value) -> tuple[str | None, bool]:
    """A value as text, and whether it was text (or no single value) in its file."""
    if value is None:
        return None, False
    if isinstance(value, bool):
        return str(value).lower(), False
    if isinstance(value, (int, float)):
        return ("1e999" if value == float("inf") else "-1e999" if value == float("-inf") else repr(value)), False
    if isinstance(value, str):
        return _string(value), True
    if isinstance(value, (datetime.datetime, datetime.date)):
        return value.isoformat(), True
    return str(value), True


def _delimited_records(text: str, sep: str):
    header, *rest = records(text, sep) or [[]]
    if header:
        yield 0, [(name, None, False) for name in header]
    for number, record in enumerate(rest, start=1):
        yield number, [(name, value or None, False) for name, value in zip(header, [*record, *[None] * len(header)])]


def file_records(extension: str, data: bytes, sniff: bool = True):
    """``(record_no, cells)`` of one stored file, a cell being ``(column, text, is text in the file)``.

    Record 0 holds the declared columns: with no text, or for Parquet with their type.
    """
    if extension == "json":
        for number, (ok, record) in enumerate(json_documents(decode(data)), start=1):
            if ok and isinstance(record, dict):
                yield number, [(_string(name), *_cell_text(value)) for name, value in record.items()]
    elif extension == "parquet":
        table = read_parquet_bytes(data)
        if table is not None:
            yield 0, [(f.name, sql_type(f.type), True) for f in table.schema]
            number = 0
            for batch in table.to_batches(max_chunksize=10_000):
                for number, row in enumerate(zip(*(c.to_pylist() for c in batch.columns)), start=number + 1):
                    yield number, [(name, *_cell_text(value)) for name, value in zip(table.column_names, row)]
    elif extension == "pdf":
        for _, number, line in pdf_lines("", data):
            yield number + 1, [("text_content", line, True)]
    elif extension == "csv" and not sniff:
        yield from _delimited_records(decode(data), ",")
    elif extension in ("csv", "txt") and (sep := detect_delimiter(extension, data)[0] or "," * (extension == "csv")):
        yield from _delimited_records(decode(data), sep)
    elif extension != "xlsx":
        for number, line in enumerate(text_lines(decode(data)), start=1):
            yield number, [("text_content", line, True)]


def sql_type(arrow_type) -> str:
    """The short SQL name of an Arrow type; every timestamp is ``timestamp``."""
    from pyspark.errors import PySparkException
    from pyspark.sql.pandas.types import from_arrow_type
    try:
        return from_arrow_type(arrow_type).simpleString().replace("timestamp_ntz", "timestamp")
    except PySparkException:
        return str(arrow_type)


# --- PDF text -----------------------------------------------------------------

_OBJ = re.compile(rb"(\d+)\s+(\d+)\s+obj\b(.*?)endobj", re.S)
_REF = re.compile(rb"(\d+)\s+\d+\s+R")
_TOKEN = re.compile(rb"\((?:\\.|[^\\)])*\)|\[|\]|/[^\s/\[\]()<>]+|-?\d*\.?\d+|[A-Za-z'\"*]+", re.S)


def _unescape(raw: bytes) -> str:
    out, i = bytearray(), 0
    simple = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f"}
    while i < len(raw):
        ch = raw[i:i + 1]
        if ch == b"\\" and i + 1 < len(raw):
            nxt = raw[i + 1:i + 2]
            if nxt in simple:
                out += simple[nxt]
                i += 2
            elif nxt.isdigit():
                j = i + 1
                while j < len(raw) and j < i + 4 and raw[j:j + 1].isdigit():
                    j += 1
                out.append(int(raw[i + 1:j], 8) & 0xFF)
                i = j
            elif nxt in (b"\n", b"\r"):
                i += 2
            else:
                out += nxt
                i += 2
        else:
            out += ch
            i += 1
    return out.decode("latin-1")


def _content_text(stream: bytes) -> str:
    """Text shown by Tj, TJ, ' and " operators; T*, Td, TD, ', " and ET start new lines."""
    parts, operands = [], []
    for tok in _TOKEN.findall(stream):
        if tok.startswith(b"("):
            operands.append(_unescape(tok[1:-1]))
        elif tok in (b"Tj", b"TJ"):
            parts.append("".join(operands))
            operands = []
        elif tok in (b"'", b'"'):
            parts.append("\n" + "".join(operands))
            operands = []
        elif tok in (b"T*", b"Td", b"TD", b"ET"):
            parts.append("\n")
            operands = []
        elif tok in (b"[", b"]") or tok[:1].isdigit() or tok[:1] in (b"-", b".") or tok.startswith(b"/"):
            continue
        else:
            operands = []
    return "".join(parts)


def pdf_pages(data: bytes, max_pages: int = 5):
    """Text of the first ``max_pages`` pages, or None for a page that cannot be decoded."""
    data = bytes(data)
    objects = {int(m.group(1)): m.group(3) for m in _OBJ.finditer(data)}
    pages = []
    trees = [k for k, o in objects.items() if re.search(rb"/Type\s*/Pages\b", o)]
    root = next((k for k in trees if not re.search(rb"/Parent\b", objects[k])), trees[0] if trees else None)

    waiting, seen = [root], set()  # a broken tree may lead back to itself
    while waiting:
        obj_id = waiting.pop()
        body = objects.get(obj_id)
        if body is None or obj_id in seen:
            continue
        seen.add(obj_id)
        if re.search(rb"/Type\s*/Page\b", body):
            pages.append(obj_id)
            continue
        kids = re.search(rb"/Kids\s*\[(.*?)\]", body, re.S)
        waiting += [int(ref) for ref in reversed(_REF.findall(kids.group(1)))] if kids else []
    if not pages:
        pages = [k for k, v in sorted(objects.items()) if re.search(rb"/Type\s*/Page\b", v)]
    for page in pages[:max_pages]:
        try:
            body = objects[page]
            contents = re.search(rb"/Contents\s*(\[(.*?)\]|(\d+\s+\d+\s+R))", body, re.S)
            refs = _REF.findall(contents.group(1)) if contents else []
            text = []
            for ref in refs:
                obj = objects[int(ref)]
                m = re.search(rb"stream\r?\n(.*?)\r?\nendstream", obj, re.S)
                raw = m.group(1)
                if b"FlateDecode" in obj[:m.start()]:
                    raw = zlib.decompress(raw)
                text.append(_content_text(raw))
            yield "".join(text)
        except Exception:
            yield None


def pypdf_pages(data: bytes, max_pages: int = 5):
    """Page texts through pypdf, for PDFs beyond the built-in reader (fonts, encodings)."""
    import pypdf
    try:
        pages = list(pypdf.PdfReader(io.BytesIO(bytes(data))).pages[:max_pages])
    except Exception:  # a malformed file gives no pages and leaves the others alone
        return
    for page in pages:
        try:
            yield page.extract_text() or ""
        except Exception:
            yield None


def default_page_decoder():
    """pypdf when it is installed, otherwise the built-in reader of plain and Flate text."""
    return pypdf_pages if importlib.util.find_spec("pypdf") is not None else pdf_pages


def pdf_lines(path: str, data: bytes, max_pages: int = 5, decoder=None):
    """``(path, line_number, text)``: stripped, non-blank lines numbered from 0 across pages.

    ``decoder(data, max_pages)`` yields each page's text, or None for a page it
    cannot decode (that page is skipped).  A file the PDF reader cannot open at
    all (see ``read_error``) gives no lines.
    """
    if read_error("pdf", data) is not None:
        return
    decoder = decoder or pdf_pages
    n = 0
    for page in decoder(data, max_pages):
        if page is None:
            continue
        for line in page.split("\n"):
            line = line.strip()
            if line:
                yield (path, n, line)
                n += 1
