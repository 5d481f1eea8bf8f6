import itertools
from collections import Counter, defaultdict
from functools import cache

from tests.brute_force.common import (
    extract_citations,
    deduplicate_pages,
    parse_date_strict,
    group_rows,
    parse_xml,
)
from tests.helpers import read_rows

NAMESPACES = {"": "http://lex.example/search"}
VALUES = ("title", "document_date", "institution", "cellar_uri", "celex")


@cache
def search_page_audit(folder):
    rows, ended_runs = [], set()
    for page in deduplicate_pages(read_rows(folder, "search_responses")):
        root = parse_xml(page["body"]) if page["status"] == 200 else None
        results = None if root is None else root.findall(".//result", NAMESPACES)
        if page["run"] in ended_runs:
            outcome = "after_end"
        elif results == []:
            outcome = "end"
            ended_runs.add(page["run"])
        else:
            outcome = (
                "used"
                if results
                else "malformed" if page["status"] == 200 else "failed"
            )
        rows.append(
            page
            | {
                "outcome": outcome,
                "results": None if results is None else len(results),
                "elements": results,
            }
        )
    return rows


def _parse_notice(notice):
    def find_text(path):
        return notice.findtext(f".//{path}", "", NAMESPACES)

    return {
        "title": find_text("EXPRESSION_TITLE/VALUE"),
        "document_date": find_text("WORK_DATE_DOCUMENT/VALUE"),
        "institution": find_text("WORK_CREATED_BY_AGENT/PREFLABEL"),
        "cellar_uri": find_text("WORK/URI/VALUE"),
        "cellar_id": find_text("WORK/URI/IDENTIFIER"),
        "celex": find_text("ID_CELEX/VALUE") or find_text("CELEX_NUMBER/VALUE"),
    }


@cache
def legislation_catalogue(folder):
    rows, counters = [], defaultdict(itertools.count)
    for page in search_page_audit(folder):
        contents = [
            element
            for result in page["elements"] or []
            for element in result.findall(".//content", NAMESPACES)[:1]
        ]
        notices = [
            element
            for content in contents
            for element in content.findall(".//NOTICE", NAMESPACES)[:1]
        ]
        for number, notice in enumerate(
            notices if page["outcome"] == "used" else [], start=1
        ):
            rows.append(
                page
                | _parse_notice(notice)
                | {"notice_no": number, "row_index": next(counters[page["run"]])}
            )
    return rows


def stream_legislation_catalogue(folder):
    return legislation_catalogue(folder)


def legislation_upsert(folder):
    rows = []
    for records in group_rows(
        [row for row in legislation_catalogue(folder) if row["cellar_id"]], "cellar_id"
    ).values():
        records.sort(key=lambda row: (row["fetched_at"], row["run"], row["row_index"]))
        timestamps = {
            "first_seen": records[0]["fetched_at"],
            "last_seen": records[-1]["fetched_at"],
        }
        rows.append(
            records[-1] | timestamps | {"n_runs": len({row["run"] for row in records})}
        )
    return rows


def legislation_by_institution_year(folder):
    documents_with_year = [
        row
        | {
            "year": getattr(
                parse_date_strict(row["document_date"], "%Y-%m-%d"), "year", None
            )
        }
        for row in legislation_upsert(folder)
    ]
    rows = []
    for (institution, year), documents in group_rows(
        documents_with_year, "institution", "year"
    ).items():
        type_counts = Counter(document["celex"][5:6] for document in documents)
        counts = {
            "n_regulations": type_counts["R"],
            "n_directives": type_counts["L"],
            "n_decisions": type_counts["D"],
        }
        totals = {
            "n_documents": len(documents),
            "n_other": len(documents) - sum(counts.values()),
        }
        rows.append(
            {"institution": institution, "document_year": year} | counts | totals
        )
    return rows


def legislation_run_changes(folder):
    docs_by_run = defaultdict(dict)
    for row in legislation_catalogue(folder):
        if row["cellar_id"]:
            docs_by_run[row["run"]].setdefault(
                row["cellar_id"], {column: row[column] for column in VALUES}
            )
    first_pages = [
        pages[0] for pages in group_rows(search_page_audit(folder), "run").values()
    ]
    rows = []
    for runs in group_rows(first_pages, "search_query").values():
        for prev_run, run in itertools.pairwise(
            sorted(runs, key=lambda row: (row["fetched_at"], row["run"]))
        ):
            for cellar_id in (
                docs_by_run[prev_run["run"]].keys() | docs_by_run[run["run"]].keys()
            ):
                old = docs_by_run[prev_run["run"]].get(cellar_id, {})
                new = docs_by_run[run["run"]].get(cellar_id, {})
                if old != new:
                    change = {
                        "change_type": (
                            "changed" if old and new else "added" if new else "removed"
                        )
                    }
                    titles = {
                        "old_title": old.get("title"),
                        "new_title": new.get("title"),
                    }
                    rows.append(
                        run
                        | change
                        | titles
                        | {"cellar_id": cellar_id, "previous_run": prev_run["run"]}
                    )
    return rows


def _build_amendment_graph(folder):
    graph = defaultdict(set)
    for row in legislation_catalogue(folder):
        if row["celex"]:
            graph[row["celex"]] |= extract_citations(row["title"], "amending ") - {
                row["celex"]
            }
    return dict(graph), set(graph).union(*graph.values())


def amendment_depth(folder):
    graph, acts = _build_amendment_graph(folder)
    rows = []
    for act in acts:
        depth, frontier, visited = 0, {act}, {act}
        while frontier and all(graph.get(node) for node in frontier):
            frontier = set().union(*(graph[node] for node in frontier)) - visited
            depth, visited = depth + 1, visited | frontier
        base_act = min((node for node in frontier if not graph.get(node)), default=None)
        rows.append(
            {"celex": act, "depth": depth if base_act else None, "base_celex": base_act}
        )
    return rows


def legislation_families(folder):
    graph, acts = _build_amendment_graph(folder)
    components = {act: {act} for act in acts}
    for act, targets in graph.items():
        merged = components[act].union(*(components[target] for target in targets))
        components.update(dict.fromkeys(merged, merged))
    return [
        {
            "celex": act,
            "family": min(component),
            "family_size": len(component),
            "catalogued": act in graph,
        }
        for act, component in components.items()
    ]


def legislation_status(folder):
    notices = [row for row in legislation_catalogue(folder) if row["celex"]]
    cited_by = defaultdict(set)
    for row, relation in itertools.product(notices, ("amending", "repealing")):
        for target in extract_citations(row["title"], f"{relation} ") - {row["celex"]}:
            cited_by[relation, target].add(row["celex"])
    return [
        {
            "celex": act,
            "status": (
                "repealed"
                if cited_by["repealing", act]
                else "amended" if cited_by["amending", act] else "unchanged"
            ),
            "n_amendments": len(cited_by["amending", act]),
            "last_amended_by": max(cited_by["amending", act], default=None),
            "repealed_by": min(cited_by["repealing", act], default=None),
        }
        for act in {row["celex"] for row in notices}
    ]
