"""Render plain text as A4 PDFs. Spark handles line wrapping and pagination; a Python helper builds the file.

Text uses Courier, which is monospaced, so lines can be wrapped by character count. The font is not embedded and
is only guaranteed to cover Western characters. Other characters get glyph names and Unicode mappings, so they can
always be searched and copied. However, Greek and Cyrillic display only if the viewer's Courier includes them, and
scripts such as Arabic or Chinese need a renderer with a suitable font (see ``write_documents``).
"""

import itertools
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.functions.text import wrap_lines

# Sizes in points. Courier's character width is 0.6 times the font size.
PAGE_WIDTH = 595
PAGE_HEIGHT = 842
MARGIN = 72
FONT_SIZE = 10
LINE_HEIGHT = 13
LINE_LENGTH = int((PAGE_WIDTH - 2 * MARGIN) / (0.6 * FONT_SIZE))
LINES_PER_PAGE = (PAGE_HEIGHT - 2 * MARGIN) // LINE_HEIGHT

_WIN_ANSI_CODES = {
    bytes([code]).decode("windows-1252", "ignore"): code
    for code in range(32, 256)
    if code != 127
}
_SUBSET_CODES = range(33, 256)
_FONTS_BY_WEIGHT = {"Plain": "Courier", "Bold": "Courier-Bold"}


def lay_out_pages(
    df: DataFrame, heading_col: str, body_col: str, output_col: str
) -> DataFrame:
    """Wrap and paginate a heading, a blank line and a body into the struct column ``output_col``.

    The struct contains ``pages``, each an array of lines, and ``n_bold``, the number of heading lines.
    """

    def wrap_column(text_col: str) -> Column:
        return wrap_lines(F.regexp_replace(text_col, r"[^\S\n ]", " "), LINE_LENGTH)

    wrapped_df = df.withColumn("_heading", wrap_column(heading_col)).withColumn(
        "_lines", F.concat("_heading", F.lit([""]), wrap_column(body_col))
    )
    page_starts = F.sequence(F.lit(1), F.size("_lines"), F.lit(LINES_PER_PAGE))
    pages = F.transform(
        page_starts, lambda start: F.slice("_lines", start, LINES_PER_PAGE)
    )
    layout = F.struct(pages.alias("pages"), F.size("_heading").alias("n_bold"))
    return wrapped_df.withColumn(output_col, layout).drop("_heading", "_lines")


def render_pdf(layout: dict) -> bytes:
    """Render one layout from :func:`lay_out_pages` as PDF bytes."""
    pages = layout["pages"]
    characters = set().union(*itertools.chain.from_iterable(pages))
    # Font 0 covers WinAnsi characters. The rest are split across as many additional fonts as needed.
    extra_subsets = itertools.batched(
        sorted(characters - _WIN_ANSI_CODES.keys()), len(_SUBSET_CODES)
    )
    fonts = [
        {char: _WIN_ANSI_CODES[char] for char in characters & _WIN_ANSI_CODES.keys()}
    ]
    fonts += [dict(zip(subset, _SUBSET_CODES)) for subset in extra_subsets]
    font_by_char = {
        char: number for number, codes in enumerate(fonts) for char in codes
    }
    translation_table = {
        ord(char): "\\" * (code in b"()\\") + chr(code)
        for codes in fonts
        for char, code in codes.items()
    }
    objects = [b"<</Type/Catalog/Pages 2 0 R>>", b""]

    def add_object(content: str, as_stream: bool = False) -> str:
        data = content.encode("latin-1")
        if as_stream:
            data = zlib.compress(data)
            data = b"<</Length %d/Filter/FlateDecode>>\nstream\n%b\nendstream" % (
                len(data),
                data,
            )
        objects.append(data)
        return f"{len(objects)} 0 R"

    def render_line(line_no: int, line: str) -> str:
        weight = "Bold" if line_no < layout["n_bold"] else "Plain"
        runs = (
            [(0, line)] if line.isascii() else itertools.groupby(line, font_by_char.get)
        )
        runs = (
            f"/{weight}{font} {FONT_SIZE} Tf ({''.join(run).translate(translation_table)}) Tj"
            for font, run in runs
        )
        return "\n".join(["T*", *runs])

    resources, page_refs = "", []
    for number, codes in enumerate(fonts):
        encoding = "/WinAnsiEncoding"
        if number:
            glyphs = "".join(map(_glyph_name, codes))
            cmap_ref = add_object(_build_unicode_cmap(codes), as_stream=True)
            encoding = (
                f"<</Differences[{_SUBSET_CODES[0]}{glyphs}]>>/ToUnicode {cmap_ref}"
            )
        for weight, name in _FONTS_BY_WEIGHT.items():
            resources += f"/{weight}{number} " + add_object(
                f"<</Type/Font/Subtype/Type1/BaseFont/{name}/Encoding{encoding}>>"
            )
    for page_index, page in enumerate(pages):
        lines = itertools.starmap(
            render_line, enumerate(page, start=page_index * LINES_PER_PAGE)
        )
        content = add_object(
            "\n".join(
                [
                    f"BT {LINE_HEIGHT} TL {MARGIN} {PAGE_HEIGHT - MARGIN} Td",
                    *lines,
                    "ET",
                ]
            ),
            True,
        )
        page_refs.append(
            add_object(
                f"<</Type/Page/Parent 2 0 R/Resources<</Font<<{resources}>>>>/Contents {content}>>"
            )
        )
    media_box = f"/MediaBox[0 0 {PAGE_WIDTH} {PAGE_HEIGHT}]"
    objects[1] = (
        f"<</Type/Pages/Kids[{' '.join(page_refs)}]/Count {len(pages)}{media_box}>>".encode()
    )

    pdf = bytearray(b"%PDF-1.4\n%\xe2\xe3\xcf\xd3\n")
    xref_entries = []
    for number, content in enumerate(objects, start=1):
        xref_entries.append(b"%010d 00000 n \n" % len(pdf))
        pdf += b"%d 0 obj\n%b\nendobj\n" % (number, content)
    xref = b"xref\n0 %d\n0000000000 65535 f \n%b" % (
        len(objects) + 1,
        b"".join(xref_entries),
    )
    return b"%b%btrailer\n<</Size %d/Root 1 0 R>>\nstartxref\n%d\n%%%%EOF\n" % (
        pdf,
        xref,
        len(objects) + 1,
        len(pdf),
    )


def _build_unicode_cmap(codes: dict[str, int]) -> str:
    """Build the ToUnicode CMap that maps a font's character codes to Unicode."""
    pairs = [
        f"<{code:02x}> <{char.encode('utf-16-be').hex()}>"
        for char, code in codes.items()
    ]
    # A bfchar section is limited to 100 entries.
    sections = [
        "\n".join([f"{len(batch)} beginbfchar", *batch, "endbfchar"])
        for batch in itertools.batched(pairs, 100)
    ]
    return "\n".join(
        [
            "/CIDInit /ProcSet findresource begin 12 dict begin begincmap /CMapName /Subset def /CMapType 2 def",
            "1 begincodespacerange <00> <ff> endcodespacerange",
            *sections,
            "endcmap CMapName currentdict /CMap defineresource pop end end",
        ]
    )


def _glyph_name(letter: str) -> str:
    return f"/uni{ord(letter):04X}" if ord(letter) <= 0xFFFF else f"/u{ord(letter):X}"
