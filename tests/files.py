"""Small statement files built by the tests: CSV exports and workbooks."""

from __future__ import annotations

import csv
import io
import zipfile
from xml.sax.saxutils import escape

HEADER = ["Data", "Lançamento", "Detalhes", "N° documento", "Valor", "Tipo Lançamento"]


def csv_statement(rows: list[list[str | None]], header: list[str] = HEADER) -> bytes:
    """A CSV export: BOM, CRLF, `;`, values quoted, None written as empty."""
    out = io.StringIO()
    out.write("\ufeff" + ";".join(header) + "\r\n")
    writer = csv.writer(out, delimiter=";", quoting=csv.QUOTE_NOTNULL, lineterminator="\r\n")
    for row in rows:
        writer.writerow(row)
    return out.getvalue().encode("utf-8")


def _col(i: int) -> str:
    name, i = "", i + 1
    while i:
        i, r = divmod(i - 1, 26)
        name = chr(65 + r) + name
    return name


def workbook(
    rows: list[list],
    shared: bool = False,
    second_sheet: list[list] | None = None,
    date_cells: set[tuple[int, int]] = frozenset(),
) -> bytes:
    """A workbook whose first sheet holds ``rows`` (header first).

    Strings are shared or inline; ints and floats are numeric cells; cells in
    ``date_cells`` (row, column) are date serials with a date style; None
    leaves the cell out.
    """
    strings: list[str] = []

    def cell(r: int, c: int, v) -> str:
        ref = f"{_col(c)}{r + 1}"
        if v is None:
            return ""
        if (r, c) in date_cells:
            return f'<c r="{ref}" s="1"><v>{v}</v></c>'
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        if shared:
            strings.append(v)
            return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>'

    def sheet(data: list[list]) -> str:
        body = "".join(
            f'<row r="{r + 1}">' + "".join(cell(r, c, v) for c, v in enumerate(row)) + "</row>"
            for r, row in enumerate(data)
        )
        return (
            '<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/'
            f'spreadsheetml/2006/main"><sheetData>{body}</sheetData></worksheet>'
        )

    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    sheets = [("Extrato", sheet(rows))]
    if second_sheet is not None:
        sheets.append(("Outra", sheet(second_sheet)))
    # The second sheet is listed first in the archive to check that the
    # workbook's own sheet order decides which sheet is read.
    workbook_xml = (
        f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
        + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
        + "</sheets></workbook>"
    )
    rels = (
        f'<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="{pkg}">'
        + "".join(
            f'<Relationship Id="rId{i + 1}" Type="{rel}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
            for i in range(len(sheets))
        )
        + "</Relationships>"
    )
    styles = (
        f'<?xml version="1.0" encoding="UTF-8"?><styleSheet xmlns="{main}"><cellXfs count="2">'
        '<xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>'
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for i in reversed(range(len(sheets))):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", sheets[i][1])
        z.writestr("xl/workbook.xml", workbook_xml)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/styles.xml", styles)
        if shared:
            sst = "".join(f"<si><t xml:space=\"preserve\">{escape(s)}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0" encoding="UTF-8"?><sst xmlns="{main}">{sst}</sst>')
    return buf.getvalue()


# The golden statement: an invented month with thousands dots, repeated
# transactions, a reused document number and reconciling balances.
GOLDEN = [
    ["28/02/2024", "Saldo Anterior", " ", " ", "100,00", " "],
    ["29/02/2024", "Pix - Recebido", "29/02 08:15 Padaria São João", "501", "1.250,40", "Entrada"],
    ["29/02/2024", "Compra com Cartão", "29/02 12:00 Café à vista", "502", "-12,30", "Saída"],
    ["00/00/0000", "Saldo do dia", " ", " ", "1.338,10", " "],
    ["01/03/2024", "Pix - Enviado", "01/03 09:00 Loja 24h", "503", "-5,25", "Saída"],
    ["01/03/2024", "Pix - Enviado", "01/03 09:05 Loja 24h", "504", "-5,25", "Saída"],
    ["01/03/2024", "Pagamento de Impostos", "01/03 10:00 TAXA", "501", "-300,00", "Saída"],
    ["00/00/0000", "Saldo do dia", " ", " ", "1.027,60", " "],
    ["31/03/2024", "S A L D O", " ", " ", "1.027,60", " "],
]
