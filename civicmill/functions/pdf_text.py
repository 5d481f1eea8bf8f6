"""PDF text extraction, called inside Spark tasks.

A reader takes a file's bytes and returns one string per page, or raises. The two built-in readers support
unencrypted files with uncompressed or Flate-compressed content streams and Western fonts. To avoid returning
partial text, they reject other files and pages that draw form XObjects. To handle those, install pdfplumber or
pypdf on all nodes; installed libraries are used as fallbacks.
"""

import io
import re
import zlib
from collections.abc import Callable, Iterator
from importlib import import_module
from importlib.util import find_spec

Reader = Callable[[bytes], list[str | None]]

_OBJECT_START = re.compile(rb"(?<!\d)(\d+)\s+\d+\s+obj\b")
_OBJECT_END = re.compile(rb"stream\r?\n|endobj")
_INDIRECT_REFERENCE = re.compile(rb"(\d+)\s+\d+\s+R\b")
_ARRAY_OBJECT = re.compile(rb"\d+\s+\d+\s+obj\s*(\[[^\]]*\])")
_DIRECT_LENGTH = re.compile(rb"/Length\s+(\d++)(?!\s+\d+\s+R)")
_XREF_SECTION = re.compile(rb"\s*(\d+) \d+\s+((?:\d{10} \d{5} [nf]\s+)*+)")
_FLATE_ONLY_FILTER = re.compile(rb"/Filter\s*(?:/FlateDecode\b|\[\s*/FlateDecode\s*\])")
_CUSTOM_ENCODING = re.compile(
    rb"/(Type0|Type3|Differences|MacRomanEncoding|ToUnicode)\b"
)
_FORM = re.compile(rb"/Subtype\s*/Form\b")
# Content stream tokens: the start of a literal string, a hexadecimal string, a comment or an operator.
_TOKEN = re.compile(rb"""\(|<[0-9A-Fa-f\s]*+>|%[^\r\n]*+|([A-Za-z'"]++)""")
_BRACKET = re.compile(rb"\\.|[()]", re.DOTALL)
_TEXT_SHOWING_OPERATORS = (b"Tj", b"TJ", b"'", b'"')
_ESCAPE = re.compile(rb"\\(?:([0-7]{1,3})|\r\n?|\n|(.))", re.DOTALL)
_ESCAPE_SEQUENCES = {
    None: b"",
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
}


def read_by_xref(pdf: bytes) -> list[str]:
    """Extract page text, locating objects through the cross-reference tables as a PDF viewer does."""
    offsets, visited = {}, set()
    position = int(pdf.rpartition(b"startxref")[2].split()[0])
    while position not in visited:
        visited.add(position)
        if not pdf.startswith(b"xref", position):
            raise ValueError("startxref does not point at a cross-reference table")
        end = position + len(b"xref")
        while section := _XREF_SECTION.match(pdf, end):
            for object_id, offset in enumerate(
                section[2].split()[::3], start=int(section[1])
            ):
                offsets.setdefault(object_id, int(offset))
            end = section.end()
        if prev_xref := re.search(
            rb"/Prev\s+(\d+)", pdf[end : pdf.index(b"startxref", end)]
        ):
            position = int(prev_xref[1])
    return _extract_page_texts(pdf, offsets)


def read_by_scanning(pdf: bytes) -> list[str]:
    """Extract page text, locating objects with a sequential scan to recover files with invalid xref offsets."""
    offsets, position = {}, 0
    while (start := _OBJECT_START.search(pdf, position)) and (
        end := _OBJECT_END.search(pdf, start.end())
    ):
        offsets[int(start[1])] = start.start()
        position = (
            end.end()
            if end[0] == b"endobj"
            else _find_stream_end(pdf, pdf[start.end() : end.start()], end.end())
        )
    return _extract_page_texts(pdf, offsets)


def read_with_pdfplumber(pdf: bytes) -> list[str | None]:
    with import_module("pdfplumber").open(io.BytesIO(pdf)) as document:
        return [page.extract_text() for page in document.pages]


def read_with_pypdf(pdf: bytes) -> list[str | None]:
    return [
        page.extract_text()
        for page in import_module("pypdf").PdfReader(io.BytesIO(pdf)).pages
    ]


BUILT_IN_READERS = {"xref": read_by_xref, "scan": read_by_scanning}
_LIBRARY_READERS = {"pdfplumber": read_with_pdfplumber, "pypdf": read_with_pypdf}


def available_readers() -> list[str]:
    """Return the names of the built-in readers, followed by those of the installed libraries."""
    return [*BUILT_IN_READERS, *filter(find_spec, _LIBRARY_READERS)]


def get_pdf_reader(name: str) -> Reader:
    """Return the named reader. Fails fast if its library is missing, to avoid producing an empty corpus."""
    if name in _LIBRARY_READERS:
        import_module(name)
        return _LIBRARY_READERS[name]
    if name not in BUILT_IN_READERS:
        raise ValueError(
            f"unknown PDF reader {name!r}; choose from {[*BUILT_IN_READERS, *_LIBRARY_READERS]}"
        )
    return BUILT_IN_READERS[name]


def _extract_page_texts(pdf: bytes, offsets: dict[int, int]) -> list[str]:
    def read_object(object_id: int) -> tuple[bytes, bytes]:
        start = _OBJECT_START.match(pdf, offsets[object_id])
        if not start or int(start[1]) != object_id:
            raise ValueError(
                f"object {object_id} is not where the cross-reference table puts it"
            )
        end = _OBJECT_END.search(pdf, start.end())
        entries = pdf[start.end() : end.start()]
        if end[0] == b"endobj":
            return entries, b""
        stream = pdf[end.end() : _find_stream_end(pdf, entries, end.end())]
        if b"/Filter" in entries and not _FLATE_ONLY_FILTER.search(entries):
            raise ValueError(
                "a page is stored with a filter that only a PDF library can undo"
            )
        return entries, zlib.decompress(stream) if b"/Filter" in entries else stream

    def resolve_refs(entries: bytes, key: bytes) -> list[int]:
        object_ids = _parse_references(entries, key)
        # The array itself may be an indirect object.
        array_match = len(object_ids) == 1 and _ARRAY_OBJECT.match(
            pdf, offsets[object_ids[0]]
        )
        return _parse_references(array_match[1], b"") if array_match else object_ids

    def iter_page_texts(object_id: int, visited: set[int]) -> Iterator[str]:
        entries, _ = read_object(object_id)
        if b"/Kids" not in entries:
            yield _extract_content_text(
                b"\n".join(
                    read_object(stream_id)[1]
                    for stream_id in resolve_refs(entries, b"/Contents")
                ),
                has_forms,
            )
        elif object_id in visited:
            raise ValueError("the page tree has a loop")
        else:
            visited.add(object_id)
            for child_id in resolve_refs(entries, b"/Kids"):
                yield from iter_page_texts(child_id, visited)

    _require_supported_encoding(pdf, offsets)
    has_forms = bool(_FORM.search(pdf))
    catalog, _ = read_object(
        _parse_references(pdf[pdf.rindex(b"/Root") :], b"/Root")[0]
    )
    return list(iter_page_texts(_parse_references(catalog, b"/Pages")[0], set()))


def _require_supported_encoding(pdf: bytes, offsets: dict[int, int]) -> None:
    """Raise ``ValueError`` if the file is encrypted or uses an unsupported font encoding."""
    if re.search(rb"/Encrypt\b", pdf[pdf.rfind(b"trailer") :]):
        raise ValueError("the file is encrypted")
    for offset in offsets.values() if _CUSTOM_ENCODING.search(pdf) else ():
        end = _OBJECT_END.search(pdf, offset)
        entries = pdf[offset : end.start()] if end else b""
        if set(_CUSTOM_ENCODING.findall(entries)) - (
            {b"ToUnicode"} if b"/WinAnsiEncoding" in entries else set()
        ):
            raise ValueError(
                "a font has character codes that only a PDF library can decode"
            )


def _parse_references(entries: bytes, key: bytes) -> list[int]:
    match = re.search(key + rb"\s*(\[[^\]]*\]|\d+\s+\d+\s+R)", entries)
    return (
        [int(object_id) for object_id in _INDIRECT_REFERENCE.findall(match[1])]
        if match
        else []
    )


def _find_stream_end(pdf: bytes, entries: bytes, start: int) -> int:
    length_match = _DIRECT_LENGTH.search(entries)
    end = start + int(length_match[1]) if length_match else start
    return (
        end
        if pdf[end : end + 16].lstrip().startswith(b"endstream")
        else pdf.index(b"endstream", start)
    )


def _extract_content_text(content: bytes, has_forms: bool) -> str:
    lines, operands, position = [], [], 0
    while token := _TOKEN.search(content, position):
        position = (
            _find_literal_end(content, token.start())
            if token[0] == b"("
            else token.end()
        )
        if token[1] in _TEXT_SHOWING_OPERATORS:
            lines.append(b"".join(map(_decode_pdf_string, operands)))
        elif token[1] == b"Do" and has_forms:
            raise ValueError(
                "a page draws a form object, whose text only a PDF library can read"
            )
        if token[1]:
            operands = []
        elif not token[0].startswith(b"%"):
            operands.append(content[token.start() : position])
    text_bytes = b"\n".join(lines)
    if text_bytes.count(0) * 4 > len(text_bytes):
        raise ValueError(
            "the text is set in two-byte codes that only a PDF library can decode"
        )
    return text_bytes.decode("windows-1252", errors="replace")


def _find_literal_end(content: bytes, start: int) -> int:
    depth = 0
    for bracket in _BRACKET.finditer(content, start):
        depth += (bracket[0] == b"(") - (bracket[0] == b")")
        if not depth:
            return bracket.end()
    raise ValueError("a string is never closed")


def _decode_pdf_string(string: bytes) -> bytes:
    if string.startswith(b"<"):
        digits = b"".join(string[1:-1].split()).decode()
        return bytes.fromhex(digits + "0" * (len(digits) % 2))
    return _ESCAPE.sub(_decode_escape, string[1:-1])


def _decode_escape(escape: re.Match) -> bytes:
    octal, character = escape.groups()
    return (
        bytes([int(octal, 8) & 0xFF])
        if octal
        else _ESCAPE_SEQUENCES.get(character, character)
    )
