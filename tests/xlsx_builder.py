"""Builds small XLSX workbooks for tests: shared and inline strings, numbers, Booleans, gaps."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def build_workbook(rows: list[list], sheets_before: int = 0, shared: bool = True) -> bytes:
    """A workbook whose first listed sheet holds ``rows`` (row 1 first).

    Strings go to the shared-string table (or inline when ``shared`` is False),
    ints and floats are numeric cells, booleans Boolean cells, ``None`` leaves
    the cell out.  ``sheets_before`` adds sheets stored earlier in the package
    but listed after the data sheet, so the first listed sheet is not sheet1.
    """
    strings: list[str] = []
    index: dict[str, int] = {}
    out_rows = []
    for r, values in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(values):
            ref = f"{_col(c)}{r}"
            if v is None:
                continue
            if isinstance(v, bool):
                cells.append(f'<c r="{ref}" t="b"><v>{int(v)}</v></c>')
            elif isinstance(v, (int, float)):
                cells.append(f'<c r="{ref}"><v>{v!r}</v></c>')
            elif shared:
                if v not in index:
                    index[v] = len(strings)
                    strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{index[v]}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
        if cells:
            out_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    data_sheet = f'<?xml version="1.0" encoding="UTF-8"?><worksheet {ns}><sheetData>{"".join(out_rows)}</sheetData></worksheet>'
    other_sheet = f'<?xml version="1.0" encoding="UTF-8"?><worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>Summary</t></is></c></row></sheetData></worksheet>'
    data_name = f"sheet{sheets_before + 1}.xml"
    sheets = [f'<sheet name="Responses" sheetId="1" r:id="rIdData"/>']
    rels = [f'<Relationship Id="rIdData" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/{data_name}"/>']
    files = {f"xl/worksheets/{data_name}": data_sheet}
    for i in range(sheets_before):
        sheets.append(f'<sheet name="Summary{i}" sheetId="{i + 2}" r:id="rIdO{i}"/>')
        rels.append(f'<Relationship Id="rIdO{i}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet{i + 1}.xml"/>')
        files[f"xl/worksheets/sheet{i + 1}.xml"] = other_sheet
    if strings:
        sst = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings)
        files["xl/sharedStrings.xml"] = f'<?xml version="1.0" encoding="UTF-8"?><sst {ns}>{sst}</sst>'
        rels.append('<Relationship Id="rIdS" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/sharedStrings" Target="sharedStrings.xml"/>')
    files["xl/workbook.xml"] = f'<?xml version="1.0" encoding="UTF-8"?><workbook {ns} {rns}><sheets>{"".join(sheets)}</sheets></workbook>'
    files["xl/_rels/workbook.xml.rels"] = ('<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                           + "".join(rels) + "</Relationships>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in files.items():
            z.writestr(name, text)
    return buf.getvalue()
