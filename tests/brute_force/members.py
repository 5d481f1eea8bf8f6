import itertools
import re
import unicodedata
from functools import cache

from tests.brute_force.common import (
    latest_html_by_url,
    group_rows,
    parse_html,
    parse_xml,
)
from tests.helpers import read_rows

DETAIL_TAGS = {
    "full_name": "fullName",
    "country": "country",
    "political_group": "politicalGroup",
    "national_party": "nationalPoliticalGroup",
}


@cache
def member_records(folder):
    rows = []
    for feed in read_rows(folder, "member_feeds"):
        root = parse_xml(feed["body"])
        for member_no, member in enumerate(
            [] if root is None else root.findall(".//mep"), start=1
        ):
            raw_id = member.findtext("id", "").strip()
            details = {
                column: member.findtext(tag, "").strip() or None
                for column, tag in DETAIL_TAGS.items()
            }
            member_id = int(raw_id) if re.fullmatch("[0-9]{1,18}", raw_id) else None
            rows.append(
                feed | details | {"member_no": member_no, "member_id": member_id}
            )
    return rows


def slugify_name(name):
    tokens = (name or "").split()
    if len(tokens) < 2:
        return None
    surname_start = next(
        (i for i, token in enumerate(tokens) if token.isupper()), len(tokens) - 1
    )
    unaccented_tokens = [
        "".join(
            c
            for c in unicodedata.normalize("NFD", token)
            if unicodedata.category(c) != "Mn"
        )
        for token in tokens
    ]
    slug_parts = [
        (token if "-" in token else unaccented).upper()
        for token, unaccented in zip(tokens, unaccented_tokens)
    ]
    given_names = "-".join(slug_parts[:surname_start])
    return given_names + "_" * bool(given_names) + "+".join(slug_parts[surname_start:])


def member_profile_urls(folder):
    rows = []
    for member in member_records(folder):
        slug = slugify_name(member["full_name"])
        url = f"https://parliament.example/meps/en/{member['member_id']}/{slug}/home"
        rows.append(
            member
            | {
                "url_name": slug,
                "profile_url": (
                    url if slug and member["member_id"] is not None else None
                ),
            }
        )
    return rows


def member_directory(folder):
    email_by_url = {}
    for url, html in latest_html_by_url(read_rows(folder, "profile_pages")).items():
        for link in parse_html(html).iter("a"):
            if "link_email" in link.get("class", "").split() and link.get(
                "href", ""
            ).startswith("mailto:"):
                email_by_url.setdefault(url, link.get("href").replace("mailto:", ""))
    return [
        member | {"email": email_by_url.get(member["profile_url"])}
        for member in member_profile_urls(folder)
    ]


def member_history(folder):
    rows = []
    for member_id, snapshots in group_rows(member_records(folder), "member_id").items():
        versions = []
        for fetched_at, records in sorted(group_rows(snapshots, "fetched_at").items()):
            latest = max(records, key=lambda row: (row["feed_id"], row["member_no"]))
            if not versions or any(
                latest[column] != versions[-1][column] for column in DETAIL_TAGS
            ):
                if versions:
                    versions[-1]["valid_to"] = fetched_at
                versions.append(
                    latest
                    | {
                        "version_no": len(versions) + 1,
                        "valid_from": fetched_at,
                        "valid_to": None,
                    }
                )
        rows += versions if member_id is not None else []
    return rows


def member_contact_list(folder):
    records = sorted(
        member_directory(folder),
        key=lambda row: (row["fetched_at"], row["feed_id"], row["member_no"]),
    )
    latest_by_member = {
        row["member_id"]: row for row in records if row["member_id"] is not None
    }
    return [row | {"listed_at": row["fetched_at"]} for row in latest_by_member.values()]


def member_group_switches(folder):
    switches = [
        new | {"from_group": old["political_group"], "to_group": new["political_group"]}
        for old, new in itertools.pairwise(member_history(folder))
        if new["version_no"] > 1
        and len({old["political_group"], new["political_group"]} - {None}) == 2
    ]
    rows = []
    for records in group_rows(switches, "from_group", "to_group").values():
        timestamps = sorted(row["valid_from"] for row in records)
        counts = {
            "n_switches": len(records),
            "n_members": len({row["member_id"] for row in records}),
        }
        rows.append(
            records[0]
            | counts
            | {"first_seen": timestamps[0], "last_seen": timestamps[-1]}
        )
    return rows


def member_email_gaps(folder):
    snapshots = read_rows(folder, "profile_pages")
    rows = []
    fetches_by_url = group_rows(snapshots, "url")
    html_by_url = latest_html_by_url(snapshots)
    successful_fetches = sorted(
        (row for row in snapshots if row["html"] is not None),
        key=lambda row: row["url"],
    )
    for member in (
        member for member in member_directory(folder) if member["email"] is None
    ):
        url, prefix = (
            member["profile_url"],
            f"https://parliament.example/meps/en/{member['member_id']}/",
        )
        links = parse_html(html_by_url.get(url, "")).iter("a")
        reasons = {
            "no_id": member["member_id"] is None,
            "no_url_name": url is None,
            "not_fetched": not fetches_by_url[url],
            "load_failed": url not in html_by_url,
            "unusable_link": any(
                "link_email" in link.get("class", "").split() for link in links
            ),
            "no_link": True,
        }
        alternate_pages = [
            row
            for row in successful_fetches
            if row["url"].startswith(prefix) and row["url"] != url
        ]
        diagnostics = {
            "reason": next(filter(reasons.get, reasons)),
            "last_fetched_at": max(
                (row["fetched_at"] for row in fetches_by_url[url]), default=None
            ),
            "other_url": (
                max(alternate_pages, key=lambda row: row["fetched_at"])["url"]
                if alternate_pages
                else None
            ),
        }
        rows.append(member | diagnostics)
    return rows
