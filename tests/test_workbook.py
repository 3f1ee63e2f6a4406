"""Reading workbook cells. The workbooks are made up for the test."""

import zipfile

from flatstar.sources.workbook import date_text, number_text, read_workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
STYLES = f"""<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="dd\\-mm\\-yyyy"/><numFmt numFmtId="171" formatCode="0.00 &quot;days&quot;"/></numFmts>
<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>"""


def write_workbook(path, rows, strings=(), date1904=False):
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{OFFICE}"><workbookPr date1904="{int(date1904)}"/><sheets><sheet name="A" sheetId="4" r:id="r7"/><sheet name="B" sheetId="1" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="r1" Target="worksheets/other.xml"/><Relationship Id="r7" Target="/xl/worksheets/first.xml"/></Relationships>')
        z.writestr("xl/styles.xml", STYLES)
        z.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>" + "".join(f"<si>{s}</si>" for s in strings) + "</sst>")
        z.writestr("xl/worksheets/first.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")


def test_cells_of_every_kind(spark, tmp_path):
    strings = ["<t>id</t>", "<t>when</t>", "<r><t>pri</t></r><r><t>ce</t></r>", "<t>東京</t><rPh sb='0' eb='2'><t>トウキョウ</t></rPh>"]
    rows = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="D1" t="s"><v>2</v></c></row>'
        '<row r="3"><c r="A3" t="inlineStr"><is><t xml:space="preserve"> a </t></is></c><c r="B3" s="1"><v>45292</v></c><c r="D3"><v>1234.5599999999999</v></c></row>'
        '<row><c t="s"><v>3</v></c><c s="2"><v>45292.75</v></c><c/><c s="3"><v>1.5E3</v></c></row>'
        '<row><c t="str"><v>formula</v></c><c t="d"><v>2024-02-29T00:00:00</v></c><c/><c t="e"><v>#N/A</v></c></row>'
        "<row/>"
    )
    write_workbook(tmp_path / "a.xlsx", rows, strings)
    got = {r.row_no: tuple(r)[2:] for r in read_workbooks(spark, str(tmp_path), ["id", "when", "price", "absent"]).collect()}
    assert got == {
        3: (" a ", "2024-01-01", "1234.56", None), 4: ("東京", "2024-01-01 18:00:00", "1500", None),
        5: ("formula", "2024-02-29", "#N/A", None), 6: (None, None, None, None),
    }


def test_dates_and_numbers():
    assert [date_text(x) for x in ("1", "59", "61", "45351")] == ["1900-01-01", "1900-02-28", "1900-03-01", "2024-02-29"]
    assert date_text("43889", since_1904=True) == "2024-02-29"
    assert date_text("1e300") == "1" + "0" * 300
    assert [number_text(x) for x in ("90", "90.0", "-0.5", "1E-7", "9007199254740993")] == ["90", "90", "-0.5", "0.0000001", "9007199254740992"]
