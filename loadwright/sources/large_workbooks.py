"""Workbooks with more rows than fit in memory.

``workbooks`` decodes many small files, each as a whole. Here a single file is read where it lies, sheet by sheet: a pull
parser hands over one row after the other while the sheet is still being unpacked, and forgets it again. Texts that the
sheets share wait in a scratch file, of which only the places are kept in memory. Sheets are compressed streams, which can't be
split, so a sheet is the unit of parallel work.
"""

from __future__ import annotations

import re
import sys
import tempfile
import zipfile
from array import array
from collections.abc import Iterator, Sequence
from typing import IO
from xml.etree import ElementTree as ET

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from loadwright.sources.workbooks import _MAIN, _PKG_REL, _REL, _text_of, row_cells

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_ROWS = 10_000
#: Characters that XML can't hold are written as their code, for example _x000D_.
ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")


def open_workbook(path: str) -> zipfile.ZipFile:
    """A workbook at a path or URI that ``pyarrow.fs`` reaches; its parts are read on demand."""
    files, name = pa.fs.FileSystem.from_uri(path.removeprefix("file:") if path.startswith("file:") else path)
    return zipfile.ZipFile(files.open_input_file(name))


def sheet_parts(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    """Name and part of each sheet, in the workbook's order."""
    targets = {r.get("Id"): r.get("Target", "") for r in ET.fromstring(book.read("xl/_rels/workbook.xml.rels")).iter(f"{_PKG_REL}Relationship")}
    sheets = ET.fromstring(book.read("xl/workbook.xml")).iter(f"{_MAIN}sheet")
    found = [(s.get("name", ""), targets.get(s.get(f"{_REL}id"), "")) for s in sheets]
    return [(name, part.lstrip("/") if part.startswith("/") else f"xl/{part}") for name, part in found]


def pull(stream: IO[bytes], tag: str) -> Iterator[ET.Element]:
    """Each element with the tag as soon as it is complete; it is dropped when the next one is asked for."""
    open_: list[ET.Element] = []
    for event, element in ET.iterparse(stream, events=("start", "end")):
        if event == "start":
            open_.append(element)
            continue
        open_.pop()
        if element.tag == tag:
            yield element
            open_[-1].remove(element)


class SharedTexts(Sequence):
    """The texts that a workbook's sheets share, in a scratch file that vanishes with this object."""

    def __init__(self, book: zipfile.ZipFile) -> None:
        self.file, self.ends = tempfile.TemporaryFile(), array("q", [0])
        if "xl/sharedStrings.xml" in book.namelist():
            with book.open("xl/sharedStrings.xml") as stream:
                for item in pull(stream, f"{_MAIN}si"):
                    self.ends.append(self.ends[-1] + self.file.write(_text_of(item).encode("utf-8", "surrogatepass")))

    def __len__(self) -> int:
        return len(self.ends) - 1

    def __getitem__(self, place: int) -> str:
        if not 0 <= place < len(self):
            raise IndexError(place)
        self.file.seek(self.ends[place])
        return self.file.read(self.ends[place + 1] - self.ends[place]).decode("utf-8", "surrogatepass")


def pull_rows(book: zipfile.ZipFile, part: str, shared: Sequence[str]) -> Iterator[tuple[int, dict[int, tuple[str, float | None]]]]:
    """Row number and filled cells of every row of a sheet, as ``row_cells`` gives them, with escaped characters restored."""
    with book.open(part) as stream:
        number = 0
        for row in pull(stream, f"{_MAIN}row"):
            number = int(row.get("r") or number + 1)
            cells = row_cells(row, shared)
            yield number, {i: (ESCAPED.sub(lambda m: chr(int(m[1], 16)), t) if "_x" in t else t, n) for i, (t, n) in cells.items()}


def workbook_rows(spark: SparkSession, path: str, headers: Sequence[str]) -> DataFrame:
    """Rows of all sheets of one workbook: ``sheet``, ``row_no`` and, for header i, ``t{i}`` (text) and ``n{i}`` (number of a numeric cell).

    Columns are picked by the exact text in each sheet's first row; a header that a sheet lacks, and an empty cell, give NULL. Rows
    without a filled cell are left out. Only a batch of rows is in memory at a time.
    """
    with open_workbook(path) as book:
        sheets = sheet_parts(book)
    names = ["sheet", "row_no", *[f"{kind}{i}" for i in range(len(headers)) for kind in "tn"]]
    kinds = [pa.string(), pa.int32(), *[pa.string(), pa.float64()] * len(headers)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sheet, part in (row.values() for batch in batches for row in batch.to_pylist()):
            with open_workbook(path) as book:
                rows, columns, out = pull_rows(book, part, SharedTexts(book)), {}, []
                for number, cells in rows:
                    if number == 1:
                        columns = {headers.index(text): i for i, (text, _) in reversed(cells.items()) if text in headers}
                    elif cells:
                        picked = [cells.get(columns.get(i), (None, None)) for i in range(len(headers))]
                        out.append((sheet, number, *[x for cell in picked for x in cell]))
                    if len(out) == BATCH_ROWS:
                        yield _batch(out, names, kinds)
                        out = []
                yield _batch(out, names, kinds)

    table = spark.createDataFrame(sheets, "sheet string, part string").repartitionByRange(max(1, len(sheets)), "part")
    return table.mapInArrow(read, "sheet string, row_no int" + "".join(f", t{i} string, n{i} double" for i in range(len(headers))))


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
