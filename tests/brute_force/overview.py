import hashlib
import re
import zlib
from collections import Counter

from tests.brute_force import consultations, debates, legislation, members
from tests.brute_force.common import (
    extract_citations,
    latest_html_by_url,
    parse_date_strict,
    group_rows,
    words,
    parse_xml,
)
from tests.helpers import read_rows


def _page_name(page):
    return f"{page['run']}/{page['page']}"


def _bad_search_pages(folder):
    return [
        page
        for page in legislation.search_page_audit(folder)
        if page["outcome"] in ("failed", "malformed")
    ]


def extraction_quarantine(folder):
    failures = {
        "debate_files": {
            row["path"]: row["status"]
            for row in debates.debate_file_audit(folder)
            if row["status"] not in ("ok", "ignored")
        },
        "search_responses": {
            _page_name(page): page["outcome"] for page in _bad_search_pages(folder)
        },
        "listing_pages": {
            _page_name(page): "failed"
            for page in read_rows(folder, "listing_pages")
            if page["html"] is None
        },
        "member_feeds": {
            str(feed["feed_id"]): "failed" if feed["body"] is None else "malformed"
            for feed in read_rows(folder, "member_feeds")
            if parse_xml(feed["body"]) is None
        },
        "response_sheets": {
            sheet["path"]: "rejected"
            for sheet in read_rows(folder, "response_sheets")
            if not consultations.parse_sheet(sheet["content"])
        },
        "attachment_files": {
            row["path"]: "unreadable"
            for row in consultations.attachment_texts(folder)
            if row["n_pages"] is None
        },
    }
    for table in ("feedback_pages", "profile_pages"):
        snapshots = read_rows(folder, table)
        failures[table] = dict.fromkeys(
            {row["url"] for row in snapshots} - latest_html_by_url(snapshots).keys(),
            "failed",
        )
    return [
        {"source_table": table, "item": item, "reason": reason}
        for table, items in failures.items()
        for item, reason in items.items()
    ]


def corpus_coverage(folder):
    responses = consultations.consultation_corpus(folder)
    presence_flags = {
        "email": [row["email"] is not None for row in members.member_directory(folder)],
        **{
            col: [bool(row[col]) for row in responses]
            for col in ("feedback_text", "pdf_downloaded", "pdf_text")
        },
        "celex": [
            bool(row["celex"]) for row in legislation.legislation_catalogue(folder)
        ],
        "speech_text": [bool(row["text"]) for row in debates.debate_speeches(folder)],
    }
    return [
        {
            "measure": measure,
            "total": len(flags),
            "present": flags.count(True),
            "missing": flags.count(False),
        }
        for measure, flags in presence_flags.items()
    ]


def crawl_backlog(folder):
    resume_pages = set()
    for run, pages in group_rows(consultations.listings(folder), "run").items():
        last_page = [page for page in pages if page["counts"]][-1]
        if last_page["has_next"] or last_page["html"] is None:
            resume_pages.add(f"{run}/{last_page['page'] + last_page['has_next']}")
    urls_with_pdf = {
        row["feedback_url"]
        for row in consultations.feedback_details(folder)
        if row["attachment_url"]
    }
    feedback_urls = {
        row["feedback_url"] for row in consultations.feedback_links(folder)
    }
    profile_urls = {
        row["profile_url"] for row in members.member_profile_urls(folder)
    } - {None}
    backlog = {
        "listing": resume_pages,
        "search": set(map(_page_name, _bad_search_pages(folder))),
        "feedback": feedback_urls
        - latest_html_by_url(read_rows(folder, "feedback_pages")).keys(),
        "attachment": urls_with_pdf
        - {row["feedback_url"] for row in consultations.completed_downloads(folder)},
        "profile": profile_urls
        - latest_html_by_url(read_rows(folder, "profile_pages")).keys(),
    }
    return [
        {"kind": kind, "target": target}
        for kind, targets in backlog.items()
        for target in targets
    ]


def act_mentions(folder):
    speech_counts = Counter(
        act
        for speech in debates.debate_speeches(folder)
        for act in extract_citations(speech["text"])
    )
    citations_by_url = {
        row["feedback_url"]: extract_citations(row["feedback_text"])
        | extract_citations(row["pdf_text"])
        for row in consultations.consultation_corpus(folder)
    }
    response_counts = Counter(act for acts in citations_by_url.values() for act in acts)
    documents = sorted(
        legislation.legislation_upsert(folder),
        key=lambda row: row["cellar_id"],
        reverse=True,
    )
    titles = {document["celex"]: document["title"] for document in documents}
    return [
        {
            "celex": act,
            "n_speeches": speech_counts[act],
            "n_responses": response_counts[act],
            "title": titles.get(act),
        }
        for act in speech_counts + response_counts
    ]


def policy_corpus(folder):
    records = []
    for row, affiliation in zip(
        debates.debate_corpus(folder),
        debates.speeches_with_affiliation(folder),
        strict=True,
    ):
        author = f"{row['first_name']} {row['last_name']}".strip()
        metadata = (
            row["urn"],
            row["ep_agenda_item"],
            author,
            row["pp"],
            affiliation["country"],
        )
        records.append(("speech", *metadata, affiliation["debate_day"], row["text"]))
    for url, responses in group_rows(
        consultations.consultation_corpus(folder), "feedback_url"
    ).items():
        row = min(responses, key=lambda row: (row["run"], row["page"], row["link_no"]))
        metadata = url, row["run"], row["name"], row["user_type"], row["country"], None
        records += [
            ("response", *metadata, row["feedback_text"]),
            ("attachment", *metadata, row["pdf_text"]),
        ]
    for row in legislation.legislation_upsert(folder):
        day = parse_date_strict(row["document_date"], "%Y-%m-%d")
        records.append(
            (
                "act",
                row["cellar_id"],
                row["celex"],
                row["institution"],
                None,
                None,
                day,
                row["title"],
            )
        )
    columns = "source item context author author_type country document_day text".split()
    return [
        {column: value or None for column, value in zip(columns, record)}
        | {"n_words": len(words(record[-1]))}
        for record in records
        if record[-1].strip()
    ]


def raw_folder_import(folder):
    rows = []
    for table, folder_name in (
        ("debate_files", "debates"),
        ("attachment_files", "attachments"),
    ):
        for content, copies in group_rows(read_rows(folder, table), "content").items():
            original = min(copies, key=lambda file: (file["modified_at"], file["path"]))
            metadata = {
                "folder": folder_name,
                "n_bytes": len(content),
                "sha256": hashlib.sha256(content).hexdigest(),
            }
            for file in copies:
                rows.append(
                    file
                    | metadata
                    | {
                        "copy_of": (
                            original["path"] if content and file != original else None
                        )
                    }
                )
    return rows


def _summarize_run(
    kind, run, pages, end_page, readable_pages, record_ids, announced=None
):
    last_page = max(page["page"] for page in pages) if end_page is None else end_page
    expected_pages = range(1, last_page + 1)
    n_distinct = len(set(record_ids) - {""})
    return {
        "kind": kind,
        "run": run,
        "end_page": end_page,
        "lost_pages": len(expected_pages)
        - sum(page["page"] in expected_pages for page in readable_pages),
        "n_records": len(record_ids),
        "n_distinct": n_distinct,
        "announced": announced,
        "shortfall": None if announced is None else announced - n_distinct,
    }


def collection_run_reconciliation(folder):
    rows = []
    notices_by_run = group_rows(legislation.legislation_catalogue(folder), "run")
    for run, pages in group_rows(legislation.search_page_audit(folder), "run").items():
        readable = [page for page in pages if page["outcome"] in ("used", "end")]
        hits = (
            parse_xml(readable[0]["body"]).findtext(
                ".//totalhits", "", legislation.NAMESPACES
            )
            if readable
            else ""
        )
        reported_total = (
            int(hits) if re.fullmatch("[0-9]{1,18}", hits.strip()) else None
        )
        end_page = next(
            (page["page"] for page in pages if page["outcome"] == "end"), None
        )
        record_ids = [row["cellar_id"] for row in notices_by_run[run]]
        rows.append(
            _summarize_run(
                "search", run, pages, end_page, readable, record_ids, reported_total
            )
        )
    links_by_run = group_rows(consultations.feedback_links(folder), "run")
    for run, pages in group_rows(consultations.listings(folder), "run").items():
        end_page = min(
            (page["page"] for page in pages if not page["has_next"]), default=None
        )
        loaded_pages = [page for page in pages if page["html"] is not None]
        record_ids = [row["feedback_url"] for row in links_by_run[run]]
        rows.append(
            _summarize_run(
                "consultation", run, pages, end_page, loaded_pages, record_ids
            )
        )
    return rows


def to_csv_bytes(header, rows, line_terminator="\n"):
    def format_field(value):
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if re.search('[,"\r\n]', text) else text
        )

    return "".join(
        ",".join(map(format_field, record)) + line_terminator
        for record in [header, *rows]
    ).encode()


def build_release_files(folder):
    def to_sorted_csv(rows, n_keys, columns):
        records = sorted(
            ([row[col] for col in columns.split()] for row in rows),
            key=lambda record: record[:n_keys],
        )
        return to_csv_bytes(columns.split(), records)

    header = "URN ep_agenda_item debate_date PP LG MEPID First_Name Last_Name SPEAKER_TYPE Text".split()
    speeches = [
        [row[col.lower()] for col in header] for row in debates.debate_corpus(folder)
    ]
    return {
        "ep_debate_data.csv": "\ufeff".encode()
        + to_csv_bytes(header, speeches, "\r\n"),
        "eurlex_metadata.csv": to_sorted_csv(
            legislation.legislation_catalogue(folder),
            2,
            "run row_index page title document_date institution cellar_uri cellar_id celex",
        ),
        "meps.csv": to_sorted_csv(
            members.member_directory(folder),
            2,
            "feed_id member_no member_id full_name country political_group national_party url_name email",
        ),
        "consultation_responses.csv": to_sorted_csv(
            consultations.consultation_corpus(folder),
            3,
            """run page link_no name country feedback_url feedback_reference user_type feedback_text
            pdf_downloaded pdf_filename pdf_text""",
        ),
    }


def research_data_release(folder):
    corpus_builders = (
        debates.debate_corpus,
        legislation.legislation_catalogue,
        members.member_directory,
        consultations.consultation_corpus,
    )
    return [
        {
            "file_name": name,
            "n_records": len(builder(folder)),
            "n_bytes": len(content),
            "crc32": zlib.crc32(content),
        }
        for (name, content), builder in zip(
            build_release_files(folder).items(), corpus_builders
        )
    ]
