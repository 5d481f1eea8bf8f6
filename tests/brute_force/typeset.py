import codecs
import re
import zlib


def extract_typeset_pages(pdf):
    """Return (font name, text) for each line of each page, decoded with the ToUnicode maps as in a PDF viewer."""
    objects = dict(re.findall(rb"(?s)(\d+) 0 obj\n(.*?)\nendobj", pdf))

    def resolve_ref(obj, key):
        return objects[re.search(b"/" + key + rb" (\d+) 0 R", obj)[1]]

    def read_stream(obj):
        return zlib.decompress(re.search(rb"(?s)stream\n(.*)\nendstream", obj)[1])

    def decode_text(font, literal):
        codes = codecs.escape_decode(re.sub(rb"(\\\\)|\\([()])", rb"\1\2", literal))[0]
        if b"/ToUnicode" not in font:
            return codes.decode("cp1252")
        cmap = dict(
            re.findall(
                r"(?m)^<(..)> <(\w+)>$",
                read_stream(resolve_ref(font, b"ToUnicode")).decode(),
            )
        )
        return bytes.fromhex("".join(cmap[f"{code:02x}"] for code in codes)).decode(
            "utf-16-be"
        )

    def iter_lines(page):
        for line in read_stream(resolve_ref(page, b"Contents")).split(b"\nT*")[1:]:
            runs = [
                (resolve_ref(page, name), text)
                for name, text in re.findall(rb"/(\w+) \d+ Tf \((.*)\) Tj", line)
            ]
            [name] = {
                re.search(rb"/BaseFont/([\w-]+)", font)[1].decode() for font, _ in runs
            }
            yield name, "".join(decode_text(*run) for run in runs)

    return [
        list(iter_lines(objects[ref]))
        for ref in re.findall(rb"(\d+) 0 R", re.search(rb"/Kids\[(.*?)\]", pdf)[1])
    ]
