import datetime as dt
import itertools
import re
from collections import defaultdict
from html.parser import HTMLParser
from xml.etree import ElementTree


def words(text):
    return [
        "".join(chars).lower()
        for is_letter, chars in itertools.groupby(text, str.isalpha)
        if is_letter
    ]


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def deduplicate_pages(rows):
    return sorted(
        (group[0] for group in group_rows(rows, "run", "page").values()),
        key=lambda row: (row["run"], row["page"]),
    )


def latest_html_by_url(snapshots):
    return {
        row["url"]: row["html"]
        for row in sorted(snapshots, key=lambda row: row["fetched_at"])
        if row["html"] is not None
    }


def parse_date_strict(text, date_format):
    try:
        parsed_date = dt.datetime.strptime(text, date_format).date()
    except ValueError:
        return None
    return parsed_date if parsed_date.strftime(date_format) == text else None


def extract_citations(text, prefix=""):
    matches = re.findall(
        prefix + r"(Regulation|Directive|Decision) \(EU\) ([0-9]{4})/([0-9]+)", text
    )
    return {
        f"3{year}{dict(Regulation='R', Directive='L', Decision='D')[kind]}{num}"
        for kind, year, num in matches
    }


def parse_xml(text):
    try:
        return None if text is None or "\0" in text else ElementTree.fromstring(text)
    except ElementTree.ParseError:
        return None


class _TreeBuilder(HTMLParser):
    ENDED_BY = {
        "li": {"li"},
        "dt": {"dt", "dd"},
        "dd": {"dt", "dd"},
        "a": {"a"},
        "p": {"p"},
        "div": {"p"},
    }

    def __init__(self):
        super().__init__()
        self.stack = [ElementTree.Element("document")]

    def handle_starttag(self, tag, attrs):
        for depth, element in reversed(list(enumerate(self.stack))):
            if element.tag in self.ENDED_BY.get(tag, ()):
                del self.stack[depth:]
            if element.tag in self.ENDED_BY.get(tag, ()) or element.tag in ("ul", "dl"):
                break
        element = ElementTree.SubElement(
            self.stack[-1], tag, {name: value or "" for name, value in reversed(attrs)}
        )
        if tag == "br":
            element.text = "\0"
        elif tag not in ("img", "meta"):
            self.stack.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.stack) if element.tag == tag
        ]
        if depths:
            del self.stack[depths[-1] :]

    def handle_data(self, data):
        if self.stack[-1].tag not in ("script", "style"):
            ElementTree.SubElement(self.stack[-1], "text").text = data


def parse_html(html):
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.stack[0]


def visible_text(element):
    return "\n".join(
        re.sub(r"\s+", " ", line).strip()
        for line in "".join(element.itertext()).split("\0")
    ).strip()
