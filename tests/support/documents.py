"""Builders for synthetic Excel workbooks and Parquet logger files."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

HEADER = ["Date/Time", "Nacelle\nWind Speed\n[m/s]", "Nacelle\nWind Direction\n[deg]"]

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def build_vendor_sheet(
    rows: Sequence[Sequence], header: Sequence = HEADER
) -> list[Sequence]:
    return [["Ten-minute log"], [], ["Unit", "WTG01"], [], [], header, *rows]


def build_workbook(
    sheets: Mapping[str, Sequence[Sequence] | str],
    use_shared_strings: bool = True,
    properties_xml: str = "",
) -> bytes:
    """Build an .xlsx file in memory. Each sheet is a list of rows or the raw XML inside its ``sheetData``."""
    shared_strings: list[str] = []

    def render_cell(value, column_index: int, row_number: int) -> str:
        address = f"{'' if column_index < 26 else chr(64 + column_index // 26)}{chr(65 + column_index % 26)}{row_number}"
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        if value.startswith("#"):
            return f'<c r="{address}" t="e"><v>{value}</v></c>'
        text_xml = f'<t xml:space="preserve">{escape(value)}</t>'
        if not use_shared_strings:
            return f'<c r="{address}" t="inlineStr"><is>{text_xml}</is></c>'
        shared_strings.append(f"<si>{text_xml}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_rows(rows: Sequence[Sequence]) -> str:
        return "".join(
            f'<row r="{row_number}">{"".join(render_cell(value, column_index, row_number) for column_index, value in enumerate(row))}</row>'
            for row_number, row in enumerate(rows, start=1)
            if row
        )

    def render_relationships(targets: Sequence[tuple[str, str]]) -> str:
        entries = (
            f'<Relationship Id="rId{index}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(entries)}</Relationships>'

    members = {}
    for index, rows in enumerate(sheets.values()):
        sheet_data = rows if isinstance(rows, str) else render_rows(rows)
        # Number the sheet files in reverse: readers must follow the workbook's sheet order, not the file names.
        members[f"xl/worksheets/sheet{len(sheets) - index}.xml"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>'
        )
    targets = [("worksheet", f"/{member}") for member in members] + [
        ("sharedStrings", "sharedStrings.xml")
    ]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="rId{index}"/>'
        for index, name in enumerate(sheets)
    )
    members |= {
        "_rels/.rels": render_relationships([("officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": render_relationships(targets),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}">{properties_xml}<sheets>{sheets_xml}</sheets></workbook>',
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_parquet_bytes(columns: Mapping[str, Sequence]) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer, row_group_size=2)
    return buffer.getvalue()
