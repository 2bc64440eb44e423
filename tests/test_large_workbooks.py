"""A workbook read row by row: shared texts, escaped characters, missing cells and several sheets."""

from __future__ import annotations

import io
import tracemalloc
import zipfile

from loadwright.sources import large_workbooks as L

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def write_book(out, sheets: dict[str, str], shared: str = "") -> None:
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as book:
        names = "".join(f'<sheet name="{n}" r:id="r{i}"/>' for i, n in enumerate(sheets))
        book.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{REL}"><sheets>{names}</sheets></workbook>')
        links = "".join(f'<Relationship Id="r{i}" Target="/xl/s{i}.xml"/>' for i in range(len(sheets)))
        book.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{links}</Relationships>')
        book.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{shared}</sst>")
        for i, rows in enumerate(sheets.values()):
            book.writestr(f"xl/s{i}.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")


def test_rows_of_all_sheets(spark, tmp_path):
    shared = "<si><t>Number</t></si><si><r><t>00</t></r><r><t xml:space='preserve'>7 </t></r></si><si><t>a_x000D_\nb_x005F_x0041_</t></si>"
    first = """<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t>Total</t></is></c></row>
        <row r="2"><c r="A2" t="s"><v>1</v></c><c r="C2"><v>12.50</v></c></row><row r="3"/><row r="5"><c r="A5" t="s"><v>2</v></c></row>"""
    second = """<row r="1"><c r="A1" t="inlineStr"><is><t>Total</t></is></c></row><row r="2"><c r="A2"><v>3</v></c></row>"""
    write_book(tmp_path / "book.xlsx", {"One": first, "Two": second, "Empty": ""}, shared)
    got = {tuple(r) for r in L.workbook_rows(spark, str(tmp_path / "book.xlsx"), ["Number", "Total"]).collect()}
    assert got == {("One", 2, "007 ", None, "12.50", 12.5), ("One", 5, "a\r\nb_x0041_", None, None, None), ("Two", 2, None, None, "3", 3.0)}


def test_memory_stays_small(tmp_path):
    out = io.BytesIO()
    write_book(out, {"Big": "".join(f'<row><c t="inlineStr"><is><t>text {i}</t></is></c></row>' for i in range(60_000))})
    with zipfile.ZipFile(out) as book:
        tracemalloc.start()
        count = sum(1 for _ in L.pull_rows(book, "xl/s0.xml", []))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
    assert count == 60_000 and peak < 2_000_000
