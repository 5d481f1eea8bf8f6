"""Row builders for the input tables. All people, addresses and texts that tests build with them are synthetic."""

import datetime as dt
import zlib

INITIATIVES = (
    "https://consult.example/info/law/better-regulation/have-your-say/initiatives"
)
NEXT_LINK = '<li class="ecl-pagination__item--next"><a aria-label="Go to next page">Next</a></li>'


def parse_date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parse_timestamp(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def moderation_fact(
    platform="TikTok", count=1, applied="2026-02-10", *flags, **overrides
) -> dict:
    """Build a content removal row. Its content and creation dates default to the application date."""
    dates = {
        "content_date": applied,
        "application_date": applied,
        "created_at": applied or "2026-02-10",
    }
    row = (
        {
            "platform_name": platform,
            "count": count,
            "decision_visibility_content_removed": True,
        }
        | dates
        | overrides
    )
    return (
        row
        | {name: row[name] and parse_date(row[name]) for name in dates}
        | dict.fromkeys(flags, True)
    )


def speech(*paragraphs, mepid="1", lg="EN", pp="G1", lib="Ana | Verd") -> str:
    speaker = f'<ORATEUR PP="{pp}" LG="{lg}" MEPID="{mepid}" LIB="{lib}"/>'
    return f"<INTERVENTION>{speaker}{''.join(f'<PARA>{text}</PARA>' for text in paragraphs)}</INTERVENTION>"


def debate_file(path, *speeches, content=None, landed="2024-03-01") -> dict:
    xml = f"<DEBATE>{''.join(speeches)}</DEBATE>".encode()
    return {
        "path": path,
        "content": xml if content is None else content,
        "modified_at": parse_timestamp(landed),
    }


def member(member_id, name="Ana VERD", group="Greens", extra="") -> str:
    return f"<mep><id>{member_id}</id><fullName>{name}</fullName><politicalGroup>{group}</politicalGroup>{extra}</mep>"


def member_feed(feed_id, fetched, *members, **overrides) -> dict:
    return {
        "feed_id": feed_id,
        "fetched_at": parse_timestamp(fetched),
        "body": f"<meps>{''.join(members)}</meps>",
    } | overrides


def snapshot(url, html, fetched="2026-01-10") -> dict:
    return {"url": url, "html": html, "fetched_at": parse_timestamp(fetched)}


def notice(cellar_id, title="An act", celex="", date="2024-06-13", extra="") -> str:
    return (
        f"<result><content><NOTICE><EXPRESSION_TITLE><VALUE>{title}</VALUE></EXPRESSION_TITLE><WORK>"
        f"<URI><VALUE>http://lex.example/{cellar_id}</VALUE><IDENTIFIER>{cellar_id}</IDENTIFIER></URI>"
        f"<WORK_DATE_DOCUMENT><VALUE>{date}</VALUE></WORK_DATE_DOCUMENT><ID_CELEX><VALUE>{celex}</VALUE></ID_CELEX>"
        f"{extra}</WORK></NOTICE></content></result>"
    )


def act(number, *amended_numbers) -> str:
    """Build the notice for regulation 2020/``number``, which amends the regulations in ``amended_numbers``."""
    title = f"Regulation (EU) 2020/{number}" + "".join(
        f" amending Regulation (EU) 2020/{amended}," for amended in amended_numbers
    )
    return notice(f"act-{number}", title, f"32020R{number}")


def search_page(run, page, *results, fetched="2026-02-01", **overrides) -> dict:
    body = f'<Envelope><found xmlns="http://lex.example/search">{"".join(results)}</found></Envelope>'
    return {
        "run": run,
        "page": page,
        "status": 200,
        "body": body,
        "search_query": "q",
        "fetched_at": parse_timestamp(fetched),
    } | overrides


def response_url(feedback_id, initiative="1-rail") -> str:
    return f"{INITIATIVES}/{initiative}/F{feedback_id}_en"


def link(feedback_id, label="Acme (Estmark)", initiative="1-rail") -> str:
    href = response_url(feedback_id, initiative).removeprefix("https://consult.example")
    return f'<li><a ecllink class="ecl-link" href="{href}">{label}</a>'


def listing_page(run, page, *links, has_next=True, **overrides) -> dict:
    html = f"<ul>{''.join(links)}</ul><ul>{NEXT_LINK * has_next}</ul>"
    return {
        "run": run,
        "page": page,
        "url": f"{INITIATIVES}/1/feedback_en",
        "html": html,
        "fetched_at": parse_timestamp("2026-01-05"),
    } | overrides


def response_page(
    feedback_id,
    text="Our view.",
    user_type="Company",
    attachment=False,
    fetched="2026-01-10",
    initiative="1-rail",
) -> dict:
    html = (
        f"<dl><dt>Feedback reference<dd>F{feedback_id}<dt>User type<dd>{user_type}</dl>"
        f'<div class="ecl-blockquote__body"><p class="ecl-blockquote__citation"><span>{text}</span></div>'
    )
    download_link = f'<a eclfiledownload download class="ecl-file__download" href="/files/{feedback_id}">Get</a>'
    return snapshot(
        response_url(feedback_id, initiative),
        html + download_link * attachment,
        fetched,
    )


def download_attempt(
    feedback_id, files_by_poll: dict, clicked="2026-01-11"
) -> list[dict]:
    """Build one row per poll of a download attempt, from a mapping of poll number to file names."""
    click = {
        "feedback_url": response_url(feedback_id),
        "clicked_at": parse_timestamp(clicked),
    }
    return [
        click | {"poll": poll, "file_names": file_names}
        for poll, file_names in files_by_poll.items()
    ]


def simple_pdf(*pages: bytes, deflate=False, startxref_error=0) -> bytes:
    """Build a PDF from the given page content streams, writing its objects in reverse order."""
    page_refs = " ".join(f"{3 + 2 * index} 0 R" for index in range(len(pages)))
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        f"<< /Type /Pages /Kids [{page_refs}] >>".encode(),
    ]
    for content in pages:
        stream = zlib.compress(content) if deflate else content
        objects.append(
            b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (len(objects) + 2)
        )
        objects.append(
            b"<< /Length %d %b>>\nstream\n%b\nendstream"
            % (len(stream), b"/Filter /FlateDecode " * deflate, stream)
        )
    pdf, xref_entries = b"%PDF-1.4\n", b""
    for object_number, body in reversed(list(enumerate(objects, start=1))):
        xref_entries = b"%010d 00000 n \n" % len(pdf) + xref_entries
        pdf += b"%d 0 obj\n%b\nendobj\n" % (object_number, body)
    xref_table = b"xref\n0 %d\n0000000000 65535 f \n%btrailer\n<< /Root 1 0 R >>\n" % (
        len(objects) + 1,
        xref_entries,
    )
    return pdf + xref_table + b"startxref\n%d\n%%%%EOF\n" % (len(pdf) + startxref_error)


def stored_file(path, content) -> dict:
    return {
        "path": path,
        "content": content,
        "modified_at": parse_timestamp("2026-01-12"),
    }
