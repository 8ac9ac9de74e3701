"""Cost sheets read from spreadsheet workbooks (a hand-made workbook for the test)."""

import zipfile
from decimal import Decimal

from pnlforge.operators.costs import mean_unit_cost
from pnlforge.plans.cost_import import import_cost_workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
STRINGS = ["Артикул продавца", "Артикул WB", "Себестоимость, руб", "SHIRT-1", "n/a"]


def _sheet(rows):
    body = []
    for r, cells in rows:
        xml = []
        for col, kind, value in cells:
            ref = f"{col}{r}"
            if kind == "s":
                xml.append(f'<c r="{ref}" t="s"><v>{value}</v></c>')
            elif kind == "inline":
                xml.append(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>')
            else:
                xml.append(f'<c r="{ref}"><v>{value}</v></c>')
        body.append(f'<row r="{r}">{"".join(xml)}</row>')
    return f'<worksheet {NS}><sheetData>{"".join(body)}</sheetData></worksheet>'


def _workbook(path, rows):
    shared = "".join(f"<si><t>{s}</t></si>" for s in STRINGS)
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("xl/sharedStrings.xml", f"<sst {NS}>{shared}</sst>")
        book.writestr("xl/worksheets/sheet1.xml", _sheet(rows))
        book.writestr("xl/worksheets/sheet2.xml", _sheet([(1, [("A", "n", 1)])]))


def test_first_tab_counts_wherever_it_is_stored(spark, tmp_path):
    folder = tmp_path / "books" / "tenant=shop"
    folder.mkdir(parents=True)
    header = [("B", "s", 1), ("C", "s", 2)]
    _workbook(folder / "costs.xlsx", [(1, header), (2, [("B", "n", "1"), ("C", "n", "999")])])
    links = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(folder / "costs.xlsx", "a") as book:
        book.writestr("xl/worksheets/sheet3.xml", _sheet([
            (1, header), (2, [("B", "n", "7"), ("C", "n", "10")]), (3, [("B", "n", "7"), ("C", "n", "0")]),
            (4, [("B", "n", "7")]), (5, [("C", "n", "3")])]))
        book.writestr("xl/workbook.xml", f'<workbook {NS} xmlns:r="{links}"><sheets><sheet name="New" sheetId="3" r:id="c"/>'
                                         '<sheet name="Old" sheetId="1" r:id="a"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="a" Target="worksheets/sheet1.xml"/>'
                                                    '<Relationship Id="c" Target="worksheets/sheet3.xml"/></Relationships>')
    rejected = str(tmp_path / "rejected")
    rows = {r.sheet_row: (r.sku, r.cost, r.status, r.unit_cost)
            for r in import_cost_workbooks(spark, str(tmp_path / "books"), rejected).collect()}
    assert rows == {2: (7, 10, "usable", 5.0), 3: (7, 0, "usable", 5.0), 4: (7, None, "missing_cost", None),
                    5: (None, 3, "missing_sku", None)}
    assert {r.sheet_row for r in spark.read.parquet(rejected).collect()} == {4, 5}
