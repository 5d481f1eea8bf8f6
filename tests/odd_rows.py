"""Small edge-case datasets for every input table. All data is synthetic, including the corrupted files."""

from tests.builders import (
    INITIATIVES,
    act,
    download_attempt,
    debate_file,
    moderation_fact,
    link,
    listing_page,
    member,
    member_feed,
    notice,
    response_page,
    response_url,
    search_page,
    simple_pdf,
    snapshot,
    speech,
    stored_file,
)

VIOLENCE = "statement_category_violence"
SCAMS = "statement_category_scams_and_fraud"
FULLY = "AUTOMATED_DECISION_FULLY"
PARTLY = "AUTOMATED_DECISION_PARTIALLY"
PROFILES_URL = "https://parliament.example/meps/en"

MODERATION = [
    *[
        moderation_fact(
            "Instagram by FACEBOOK",
            3_000_000_000,
            "2026-01-01",
            VIOLENCE,
            "keyword_other",
            "keyword_nudity",
        )
    ]
    * 2,
    moderation_fact(
        "tiktok lite",
        7,
        "2026-04-30",
        VIOLENCE,
        SCAMS,
        "keyword_other",
        "keyword_nudity",
        "keyword_suicide",
    ),
    moderation_fact(
        "TikTok",
        9,
        "2026-05-01",
        SCAMS,
        automated_decision=FULLY,
        source_type="SOURCE_VOLUNTARY",
    ),
    moderation_fact(
        "TikTok",
        5,
        "2023-12-31",
        SCAMS,
        automated_decision=PARTLY,
        source_type="SOURCE_VOLUNTARY",
    ),
    moderation_fact(
        "LinkedIn",
        None,
        "2026-03-03",
        SCAMS,
        automated_decision=PARTLY,
        decision_ground="DECISION_GROUND_ILLEGAL_CONTENT",
    ),
    moderation_fact(
        "YouTube",
        0,
        decision_account="DECISION_ACCOUNT_SUSPENDED",
        account_type="ACCOUNT_TYPE_PRIVATE",
    ),
    moderation_fact(
        "YouTube",
        None,
        decision_account="DECISION_ACCOUNT_TERMINATED",
        account_type="ACCOUNT_TYPE_BUSINESS",
    ),
    moderation_fact(
        "Snapchat",
        4,
        source_type="SOURCE_ARTICLE_16",
        decision_visibility_content_removed=None,
        decision_visibility_content_disabled=True,
    ),
    moderation_fact(
        "Snapchat",
        8,
        decision_visibility_content_removed=None,
        decision_visibility_content_disabled=False,
    ),
    moderation_fact(
        "Snapchat",
        -2,
        None,
        content_date="2026-06-01",
        automated_decision=f" {FULLY}",
        source_type="",
    ),
    moderation_fact(
        None,
        6,
        "2024-01-01",
        content_type_product=True,
        created_at="2026-06-11",
        content_date="2023-12-01",
    ),
    moderation_fact(
        "",
        6,
        "2025-12-29",
        content_date="2026-01-02",
        created_at="2026-05-09",
        automated_decision=FULLY.lower(),
    ),
    *[
        moderation_fact("Shop", 10, f"2025-03-0{day}", created_at="2025-03-09")
        for day in range(1, 8)
    ],
    moderation_fact("Shop", 50, "2025-03-08"),
    moderation_fact("Shop", 76, "2025-03-29"),
    *[
        moderation_fact(
            "Shop",
            2**month,
            f"2024-0{month}-15",
            SCAMS,
            automated_decision=(FULLY, PARTLY)[month % 2],
        )
        for month in (1, 2, 3, 6, 7, 9)
    ],
]

DEBATE_FILES = [
    debate_file(
        "CRE-9-2022-07-04-ITM-015_EN.xml",
        speech(
            " \u00a0First <I>inline</I><!-- no --> <![CDATA[<part>]]>. ",
            " ",
            "Artificial",
            "INTELLIGENCE; liability",
        ),
        "<INTERVENTION/>",
        speech("outer <PARA>inner</PARA>", mepid="2", lib=" No bar ", lg="FR", pp="G2"),
        speech(
            "İstanbul's ΟΔΟΣ.Α biometrics biométric machine-learning machine learning",
            mepid="",
            lib="A|B|C",
        ),
        speech("yes " * 7 + '"quoted", line&#13;\nbreak', mepid="2", lg="DE"),
        speech("yes no " * 6, mepid="01"),
        '<PART><INTERVENTION><X><ORATEUR MEPID="9"/></X><PARA>deep</PARA></INTERVENTION></PART>',
    ),
    debate_file(
        "CRE-9-2023-02-30-ITM-001_EN.xml",
        speech("no " * 5, pp="G2"),
        landed="2025-01-01",
    ),
    debate_file(
        "CRE-9-2023-03-01-ITM-001_EN.xml",
        speech(),
        speech(mepid="3"),
        landed="2024-12-31 23:59:59",
    ),
    debate_file("CRE-9-2022-07-04_FR.xml", speech("liability liability")),
    debate_file(
        "a2.xml",
        content=b"<?xml version='1.0' encoding='Windows-1252'?><D>%b</D>"
        % speech("\x80 \x81").encode("latin-1"),
    ),
    debate_file(
        "a10.xml", content=b"\xef\xbb\xbf<D>%b</D>" % speech("\xff").encode("latin-1")
    ),
    debate_file("\U0001f4c4.xml", speech("astral")),
    debate_file("\uff5e.xml", speech("wide")),
    debate_file("root.xml", content=speech("only the root").encode()),
    debate_file("a11.xml", content=b"<D><INTERVENTION>"),
    debate_file("wide.xml", content="<D/>".encode("utf-16")),
    debate_file("wide-unmarked.xml", content="<D/>".encode("utf-16-le")),
    debate_file("odd.xml", content=b'<?xml version="1.0" encoding="x-none"?><D/>'),
    debate_file("hex.xml", content=b'<?xml version="1.0" encoding="hex"?><D/>'),
    debate_file("late.xml", content=b"<D" + b" " * 185 + b'encoding="x-none"/>'),
    debate_file("empty.xml", content=b""),
    debate_file("blank.xml", content=b" \r\n"),
    debate_file("old/a.xml", speech("ignored")),
    debate_file("a.XML", speech("ignored")),
]

MEMBER_FEEDS = [
    member_feed(
        1,
        "2022-07-04 23:59",
        member(1),
        member(" 2 ", "Ila van To\u0301rvel", ""),
        member("x"),
        member("9" * 19),
    ),
    member_feed(
        2,
        "2022-07-04 23:59",
        member(1, group="Left"),
        member(1, group="Right", extra="<seat> 4 </seat>"),
    ),
    member_feed(
        3,
        "2022-07-05",
        member(1, group="Right"),
        f"<new>{member(2, 'Solo')}</new>",
        "<mep/>",
    ),
    member_feed(
        4,
        "2025-06-01",
        member("001"),
        member(3, "J. Jean-François\u00a0Straß", extra="<email>x</email><id>4</id>"),
    ),
    member_feed(
        5,
        "2025-06-01 00:30",
        member(1, group="Right"),
        member(3, "Łukasz McDONALD 123"),
    ),
    member_feed(6, "2025-07-01", body=None),
    member_feed(7, "2025-07-01", body="<meps><mep>"),
    member_feed(-8, "2025-07-01", body=member(1)),
]

PROFILE_PAGES = [
    snapshot(
        f"{PROFILES_URL}/1/ANA_VERD/home",
        '<a class="link_email" href="mailto:old@parliament.example">',
        "2026-01-01",
    ),
    *[
        snapshot(
            f"{PROFILES_URL}/1/ANA_VERD/home",
            "<A CLASS='x link_email' HREF=mailto:mailto:a@parliament.example?a&amp;b>",
        )
    ]
    * 2,
    snapshot(f"{PROFILES_URL}/1/ANA_VERD/home", None, "2026-02-01"),
    snapshot(
        f"{PROFILES_URL}/2/ILA-VAN_TORVEL/home",
        '<!-- <a class="link_email" href="mailto:a"> --><script>"<a class=link_email href=mailto:b>"</script>'
        '<a class="link_email_old" href="mailto:c"></a><a class="link_email" href="MAILTO:d"></a>',
    ),
    snapshot(f"{PROFILES_URL}/3/ŁUKASZ-MCDONALD_123/home", None),
]

_SECOND_AGENT = "".join(
    f"<WORK_CREATED_BY_AGENT><PREFLABEL>{name}</PREFLABEL></WORK_CREATED_BY_AGENT>"
    for name in (" Council", "Board")
)
SEARCH_RESPONSES = [
    *[
        search_page(
            "r1",
            1,
            notice("a", " First <b>x</b> y", extra=_SECOND_AGENT),
            notice(""),
            notice("a", "Again"),
        )
    ]
    * 2,
    search_page("r1", 2, notice("lost"), status=500),
    search_page("r1", 3, body="<Envelope>"),
    search_page(
        "r1", 4, "<result/><result><content/><content><NOTICE/></content></result>"
    ),
    search_page(
        "r1",
        5000,
        notice(
            "b",
            date="2024-02-30",
            extra="<CELEX_NUMBER><VALUE>32024L7</VALUE></CELEX_NUMBER>",
        ),
    ),
    search_page(
        "r1", 5001, '<result xmlns="http://other.example"/>', fetched="2026-04-02"
    ),
    search_page("r1", 5002, notice("beyond")),
    search_page("r1", 5003, status=None, body=None),
    search_page(
        "r2",
        2,
        notice("a", "Corrected"),
        notice("c", "Twin", "32024L7", "2024-6-1"),
        fetched="2026-05-01",
    ),
    search_page("r3", 1, body=None, fetched="2026-05-01"),
    search_page("", 1, notice("a", "Tied"), fetched="2026-05-01", search_query="other"),
    search_page(
        "a/b=c",
        1,
        *[act(number, number - 1) for number in range(11, 30)],
        *[
            act(1, 2),
            act(2, 3),
            act(3, 1),
            act(4, 1, 29),
            act(5, 5),
            act(6, 10, 5),
            act(7, 8),
            act(8, 7, 6),
            act(9),
        ],
        notice(
            "repeal",
            "Directive (EU) 2021/1 repealing Regulation (EU) 2020/29",
            "32021L1",
        ),
        search_query="amendments",
    ),
]

LISTING_PAGES = [
    *[
        listing_page(
            "c1",
            1,
            link(1),
            link(2, "Acme (EU) Ltd<br>\n ( Fennig )"),
            link(3, "A) B (C"),
            link(4, ""),
        )
    ]
    * 2,
    listing_page(
        "c1",
        3,
        link(1, "A (B (C))"),
        link(5, "Anonymous"),
        link(6, "Acme (Estmark"),
        has_next=False,
    ),
    listing_page("c1", 4, link(7)),
    listing_page("c1", 5, html=None),
    listing_page(
        "c2",
        1,
        link(1, "<b>ACME</b>&nbsp;(Estmark)", "2-air"),
        link(2),
        f'<a class="ecl-link" href="{INITIATIVES}/1/F9">x</a>',
    ),
    listing_page("c2", 2, html=None),
    listing_page("c2", 3, link(8)),
    listing_page("c3", 2_147_483_647, link(9)),
]

FEEDBACK_PAGES = [
    response_page(1, "Old text", fetched="2026-01-01"),
    *[
        response_page(
            1,
            " See <span>Directive</span> (EU) 2024/7 <br/> <br>rail\n rail &lt; air ",
            attachment=True,
        )
    ]
    * 2,
    snapshot(response_url(1), None, "2026-03-01"),
    response_page(1, "Air fares", "Trade union", initiative="2-air"),
    response_page(2, "", "Citizen", attachment=True),
    snapshot(
        response_url(3),
        response_page(3)["html"]
        .replace("__body", "__body wide")
        .replace("User type", "user type"),
    ),
    snapshot(response_url(4), None),
    snapshot(
        response_url(5),
        '<h1>Error</h1><a eclfiledownload download class="ecl-file__download">',
    ),
    response_page(6, "Decision (EU)", attachment=True),
    response_page(10, "Rail", attachment=True),
]

DOWNLOAD_POLLS = [
    *download_attempt(1, {0: [], 1: ["first.pdf"]}, "2026-01-01"),
    *download_attempt(
        1,
        {
            0: ["old.pdf", "x.crdownload"],
            1: ["a.pdf", "b.crdownload"],
            2: None,
            4: ["z.pdf", None, "a.pdf", "a.pdf", "old.pdf"],
        },
    )
    * 2,
    *download_attempt(1, {0: ["a.pdf"], 20: ["a.pdf", "B.PDF"]}, "2026-02-01"),
    *download_attempt(2, {0: [], 20: ["gone.pdf"], 25: []}),
    *download_attempt(3, {0: [], 1: ["é 100% #.pdf"]}),
    *download_attempt(6, {0: None, 1: ["a.pdf"]}),
    *download_attempt(6, {0: [], -1: ["a.pdf"], 21: ["a.pdf"]}, "2026-01-12"),
    *download_attempt(10, {1: ["a.pdf"]}),
    *download_attempt(11, {0: [], 1: ["c.pdf.crdownload"]}),
]

ATTACHMENT_FILES = [
    stored_file(
        "a.pdf",
        simple_pdf(
            b"(Regulation \\(EU\\) 2020/11) Tj\n(\\200 \\\\ ) Tj",
            b"",
            b"(rail) Tj",
            deflate=True,
        ),
    ),
    stored_file(
        "é 100% #.pdf", simple_pdf(b"(one) Tj", b"(two) Tj", startxref_error=7)
    ),
    stored_file("space.pdf", simple_pdf(b"( ) Tj")),
    stored_file("scan.PDF", simple_pdf(b"0 0 9 9 re f")),
    stored_file("c.pdf.crdownload", simple_pdf(b"(cut) Tj")[:-9]),
    stored_file("hollow.pdf", b"%PDF-1.4\n%%EOF"),
    stored_file("page.pdf", b"<html>%%EOF"),
    stored_file("empty.pdf", b""),
]

RESPONSE_SHEETS = [
    stored_file(
        "study 1/responses.csv",
        '\ufeff"name",feedback_url,page,pdf_downloaded,pdf_filename,name,pdf_text\r\n'
        f"NA,{response_url(1)},007,TRUE,a.pdf,second,stale\r\n\r\n"
        '" two\r\nlines, ""quoted"" \\",,1234567890,yes,é 100% #.pdf\r\n'
        f'5" disk,{response_url(3)}, 1,false,space.pdf\r\n""\r\nshort\r\nshort\r\n,,,,A.PDF',
    ),
    stored_file(
        "plain.csv", f"notes,feedback_url,name\n{'n' * 20_000},{response_url(2)},Acme\n"
    ),
    stored_file("header.csv", "name,feedback_url\n"),
    stored_file("empty.csv", ""),
    stored_file("unlinked.csv", "name,Feedback_URL\na,b\n"),
    stored_file("open.csv", 'name,feedback_url\na,b\n"c"",d\n'),
    stored_file("long.csv", "name,feedback_url\na,b\nc,d,\n"),
]

EDGE_CASE_TABLES = {
    "moderation": MODERATION,
    "debate_files": DEBATE_FILES,
    "member_feeds": MEMBER_FEEDS,
    "profile_pages": PROFILE_PAGES,
    "search_responses": SEARCH_RESPONSES,
    "listing_pages": LISTING_PAGES,
    "feedback_pages": FEEDBACK_PAGES,
    "download_polls": DOWNLOAD_POLLS,
    "attachment_files": ATTACHMENT_FILES,
    "response_sheets": RESPONSE_SHEETS,
}
