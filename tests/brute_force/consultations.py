import codecs
import csv
import hashlib
import io
import math
import re
import zlib
from collections import Counter
from functools import cache
from urllib.parse import urljoin

from tests.brute_force.common import (
    latest_html_by_url,
    deduplicate_pages,
    group_rows,
    parse_html,
    visible_text,
    words,
)
from tests.helpers import read_rows

SHEET_COLUMNS = "name country feedback_url page feedback_reference user_type feedback_text pdf_downloaded pdf_filename".split()


@cache
def listings(folder):
    """Return deduplicated listing pages with their parsed HTML and pagination flags.

    `has_next` marks a next-page link; `counts` is true up to and including the run's first page without one.
    """
    pages, ended_runs = [], set()
    for page in deduplicate_pages(read_rows(folder, "listing_pages")):
        root = parse_html(page["html"] or "")
        next_items = [
            item
            for item in root.iter("li")
            if "ecl-pagination__item--next" in item.get("class", "")
        ]
        has_next = any(
            item.findall(".//a[@aria-label='Go to next page']") for item in next_items
        )
        pages.append(
            page
            | {
                "root": root,
                "has_next": has_next,
                "counts": page["run"] not in ended_runs,
            }
        )
        if not has_next:
            ended_runs.add(page["run"])
    return pages


@cache
def feedback_links(folder):
    rows = []
    for page in listings(folder):
        links = [
            link
            for link in page["root"].findall(".//a[@ecllink][@class][@href]")
            if page["counts"]
            and "ecl-link" in link.get("class")
            and "/F" in link.get("href")
            if "/info/law/better-regulation/have-your-say/initiatives/"
            in link.get("href")
        ]
        for link_no, link in enumerate(links, start=1):
            name, country = visible_text(link), ""
            if {"(", ")"} <= set(name):
                name_part, _, country_part = name.rpartition("(")
                name = name_part.strip()
                country = country_part.rpartition(")")[0].strip()
            rows.append(
                page
                | {
                    "link_no": link_no,
                    "name": name,
                    "country": country,
                    "feedback_url": urljoin(page["url"], link.get("href")),
                }
            )
    return rows


def _extract_definition(root, term):
    candidates = set()
    for parent in root.iter():
        term_indexes = [
            i
            for i, child in enumerate(parent)
            if child.tag == "dt" and term in visible_text(child)
        ]
        candidates.update(parent[term_indexes[0] :] if term_indexes else [])
    return next(
        (visible_text(element) for element in root.iter("dd") if element in candidates),
        "",
    )


def _extract_quoted_text(root):
    quotes = root.findall(
        ".//div[@class='ecl-blockquote__body']//p[@class='ecl-blockquote__citation']//span"
    )
    return visible_text(quotes[0]) if quotes else ""


@cache
def feedback_details(folder):
    rows = []
    for url, html in latest_html_by_url(read_rows(folder, "feedback_pages")).items():
        root = parse_html(html)
        links = [
            link
            for link in root.findall(".//a[@eclfiledownload][@download]")
            if "ecl-file__download" in link.get("class", "")
        ]
        rows.append(
            {
                "feedback_url": url,
                "feedback_reference": _extract_definition(root, "Feedback reference"),
                "user_type": _extract_definition(root, "User type"),
                "feedback_text": _extract_quoted_text(root),
                "attachment_url": (
                    urljoin(url, links[0].get("href"))
                    if links and "href" in links[0].attrib
                    else None
                ),
            }
        )
    return rows


def consultation_responses(folder):
    details_by_url = {row["feedback_url"]: row for row in feedback_details(folder)}
    defaults = {"feedback_reference": "", "user_type": "", "feedback_text": ""}
    return [
        link | details_by_url.get(link["feedback_url"], defaults)
        for link in feedback_links(folder)
    ]


def stream_response_enrichment(folder):
    return consultation_responses(folder)


@cache
def completed_downloads(folder):
    rows = []
    for polls in group_rows(
        read_rows(folder, "download_polls"), "feedback_url", "clicked_at"
    ).values():
        poll_files = {
            poll["poll"]: set(poll["file_names"]) - {None}
            for poll in polls
            if poll["file_names"] is not None
        }
        for poll_no in range(1, 21) if 0 in poll_files else []:
            file_names = poll_files.get(poll_no, set())
            new_pdfs = [
                name for name in file_names - poll_files[0] if name.endswith(".pdf")
            ]
            if new_pdfs and not any(
                name.endswith(".crdownload") for name in file_names
            ):
                rows += [
                    polls[0] | {"poll": poll_no, "file_name": name} for name in new_pdfs
                ]
                break
    return rows


def _with_downloads(folder, rows):
    urls_with_pdf = {
        row["feedback_url"]
        for row in feedback_details(folder)
        if row["attachment_url"] is not None
    }
    downloads = sorted(
        completed_downloads(folder), key=lambda row: row["file_name"], reverse=True
    )
    file_names = {
        row["feedback_url"]: row["file_name"]
        for row in sorted(downloads, key=lambda row: row["clicked_at"])
        if row["feedback_url"] in urls_with_pdf
    }
    return [
        row
        | {
            "pdf_filename": file_names.get(row["feedback_url"]),
            "pdf_downloaded": row["feedback_url"] in file_names,
        }
        for row in rows
    ]


def extract_pdf_pages(pdf):
    """Extract the text lines from each page of a simple PDF, as bytes."""
    objects = dict(re.findall(rb"(?s)(\d+) 0 obj\n(.*?)\nendobj", pdf))
    pages = []
    for page_id in re.findall(rb"(\d+) 0 R", re.search(rb"/Kids ?\[(.*?)\]", pdf)[1]):
        content = objects[re.search(rb"/Contents (\d+)", objects[page_id])[1]]
        stream = re.search(rb"(?s)stream\n(.*)\nendstream", content)[1]
        literals = re.findall(
            rb"\((.*)\) Tj",
            zlib.decompress(stream) if b"/FlateDecode" in content else stream,
        )
        pages.append(
            [
                codecs.escape_decode(re.sub(rb"(\\\\)|\\([()])", rb"\1\2", literal))[0]
                for literal in literals
            ]
        )
    return pages


@cache
def attachment_texts(folder):
    rows = []
    for file in read_rows(folder, "attachment_files"):
        if re.fullmatch(rb"(?s)%PDF-.*/Kids.*%%EOF\s*", file["content"]):
            pages = [
                b"\n".join(lines).decode("cp1252")
                for lines in extract_pdf_pages(file["content"])
            ]
            text = "\n\n".join(filter(None, pages))
            rows.append(
                file
                | {
                    "status": "ok" if text else "no_text",
                    "n_pages": len(pages),
                    "text": text,
                }
            )
        else:
            rows.append(file | {"status": "unreadable", "n_pages": None, "text": ""})
    return rows


def attachment_text_store(folder):
    return [
        min(files, key=lambda file: file["path"])
        | {
            "sha256": hashlib.sha256(content).hexdigest(),
            "load_no": (
                1
                if any(str(file["modified_at"]) < "2026-03-01" for file in files)
                else 2
            ),
            "n_files": len(files),
        }
        for content, files in group_rows(attachment_texts(folder), "content").items()
    ]


def _with_texts(folder, rows):
    text_by_path = {file["path"]: file["text"] for file in attachment_texts(folder)}
    return [
        row | {"pdf_text": text_by_path.get(row["pdf_filename"], "")} for row in rows
    ]


def consultation_corpus(folder):
    return _with_texts(folder, _with_downloads(folder, consultation_responses(folder)))


def parse_sheet(content):
    """Parse a CSV sheet into its header followed by its data records, or return None if it is invalid."""
    try:
        header, *records = filter(
            None,
            csv.reader(
                io.StringIO(content.removeprefix("\ufeff"), newline=""), strict=True
            ),
        )
    except (csv.Error, ValueError):
        return None
    is_valid = {"name", "feedback_url"} <= set(header) and all(
        len(record) <= len(header) for record in records
    )
    return [header, *records] if is_valid else None


@cache
def response_sheet_rows(folder):
    rows = []
    for sheet in read_rows(folder, "response_sheets"):
        header, *records = parse_sheet(sheet["content"]) or [[]]
        for row_no, record in enumerate(records, start=1):
            fields = dict(reversed(list(zip(header, record))))
            row = {column: fields.get(column) or None for column in SHEET_COLUMNS}
            row["page"] = (
                int(row["page"])
                if re.fullmatch("[0-9]{1,9}", row["page"] or "")
                else None
            )
            row["pdf_downloaded"] = {"true": True, "false": False}.get(
                (row["pdf_downloaded"] or "").lower()
            )
            rows.append(row | {"path": sheet["path"], "row_no": row_no})
    return rows


def consultation_attachment_status(folder):
    return _with_downloads(folder, response_sheet_rows(folder))


def consultation_attachment_text(folder):
    return _with_texts(folder, response_sheet_rows(folder))


def attachment_reconciliation(folder):
    sizes = {
        file["path"]: len(file["content"])
        for file in read_rows(folder, "attachment_files")
    }
    csv_refs = [
        row | {"file_name": row["pdf_filename"]}
        for row in response_sheet_rows(folder)
        if row["pdf_filename"]
    ]
    refs_by_file = dict(group_rows(completed_downloads(folder) + csv_refs, "file_name"))
    rows = []
    for name in sizes.keys() | refs_by_file.keys():
        unmatched_status = "unfinished" if name.endswith(".crdownload") else "orphan"
        status = (
            "missing"
            if name not in sizes
            else "linked" if name in refs_by_file else unmatched_status
        )
        urls = {row["feedback_url"] for row in refs_by_file.get(name, [])} - {None}
        rows.append(
            {
                "file_name": name,
                "status": status,
                "n_responses": len(urls),
                "n_bytes": sizes.get(name),
            }
        )
    return rows


def _responses_by_run(rows):
    return group_rows(
        [group[0] for group in group_rows(rows, "run", "feedback_url").values()], "run"
    )


def consultation_respondent_mix(folder):
    return [
        {
            "run": run,
            "dimension": dimension,
            "label": label,
            "n_responses": len(group),
            "share": len(group) / len(responses),
            "n_with_text": sum(bool(row["feedback_text"]) for row in group),
        }
        for run, responses in _responses_by_run(consultation_responses(folder)).items()
        for dimension in ("country", "user_type")
        for label, group in group_rows(responses, dimension).items()
    ]


def repeat_respondents(folder):
    org_responses = []
    for row in consultation_responses(folder):
        initiative, separator, _ = (
            row["feedback_url"].partition("/initiatives/")[2].partition("/")
        )
        if separator and row["name"] and row["user_type"] not in ("", "Citizen"):
            org_responses.append(
                row | {"organisation": row["name"].lower(), "initiative": initiative}
            )
    rows = []
    for group in group_rows(org_responses, "organisation", "country").values():
        initiatives, urls, types = (
            {row[column] for row in group}
            for column in ("initiative", "feedback_url", "user_type")
        )
        if len(initiatives) > 1:
            rows.append(
                group[0]
                | {
                    "n_initiatives": len(initiatives),
                    "n_responses": len(urls),
                    "user_types": sorted(types),
                }
            )
    return rows


def consultation_key_terms(folder):
    corpus = consultation_corpus(folder)
    tokens_by_url = {
        row["feedback_url"]: words(row["feedback_text"]) + words(row["pdf_text"])
        for row in corpus
    }
    n_nonempty_docs = sum(map(bool, tokens_by_url.values()))
    doc_freq = Counter(
        word for tokens in tokens_by_url.values() for word in set(tokens)
    )
    rows = []
    for run, responses in _responses_by_run(corpus).items():
        term_freq = Counter(
            word
            for response in responses
            for word in tokens_by_url[response["feedback_url"]]
        )
        ranked = sorted(
            (-tf * math.log(n_nonempty_docs / doc_freq[word]), word)
            for word, tf in term_freq.items()
        )
        for rank, (neg_tfidf, word) in enumerate(ranked[:10], start=1):
            rows.append(
                {
                    "run": run,
                    "sort_order": rank,
                    "word": word,
                    "uses": term_freq[word],
                    "n_responses": doc_freq[word],
                    "score": -neg_tfidf,
                }
            )
    return rows


def feedback_edits(folder):
    snapshots = sorted(
        read_rows(folder, "feedback_pages"), key=lambda row: row["fetched_at"]
    )
    parsed_snapshots = [
        row | {"text": _extract_quoted_text(parse_html(row["html"] or ""))}
        for row in snapshots
    ]
    rows = []
    for url, versions in group_rows(
        [row for row in parsed_snapshots if row["text"]], "url"
    ).items():
        first_last = {"first": versions[0], "last": versions[-1]}
        if first_last["first"]["text"] != first_last["last"]["text"]:
            fields = {
                f"{prefix}_{col}": row[col]
                for prefix, row in first_last.items()
                for col in ("fetched_at", "text")
            }
            rows.append({"feedback_url": url} | fields)
    return rows
