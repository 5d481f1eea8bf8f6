import itertools
import re
from collections import Counter
from functools import cache

from tests.brute_force.common import parse_date_strict, group_rows, words, parse_xml
from tests.brute_force.members import member_records
from tests.helpers import read_rows

TERMS = (
    "artificial intelligence",
    "machine learning",
    "content moderation",
    "biometric",
    "liability",
)


@cache
def debate_file_audit(folder):
    return [
        file | _audit_debate_file(file["path"], file["content"])
        for file in sorted(
            read_rows(folder, "debate_files"), key=lambda row: row["path"]
        )
    ]


def _audit_debate_file(path, content):
    audit = {"charset": None, "damaged": None, "speeches": None, "elements": []}
    if "/" in path or not path.endswith(".xml"):
        return audit | {"status": "ignored"}
    if not content.strip():
        return audit | {"status": "blank"}
    encoding_matches = re.findall(
        """encoding=(?:"([^"]+)"|'([^']+)')""", content[:200].decode("latin-1")
    )
    audit["charset"] = (
        "".join(encoding_matches[0]).lower() if encoding_matches else "utf-8"
    )
    try:
        text = str(content.removeprefix(b"\xef\xbb\xbf"), audit["charset"], "replace")
    except LookupError:
        return audit | {"status": "unknown_charset"}
    root = parse_xml(text)
    if root is None:
        return audit | {"status": "malformed"}
    elements = [element for element in root.iter("INTERVENTION") if element is not root]
    return audit | {
        "status": "ok",
        "damaged": "\ufffd" in text,
        "speeches": len(elements),
        "elements": elements,
    }


@cache
def debate_speeches(folder):
    rows = []
    for file in debate_file_audit(folder):
        item = file["path"].replace(".xml", "").replace("_EN", "")
        date = ".".join(item.split("-")[4:1:-1]) if item.count("-") >= 4 else ""
        metadata = {
            "ep_agenda_item": item,
            "debate_date": date,
            "debate_day": parse_date_strict(date, "%d.%m.%Y"),
        }
        for speech_no, element in enumerate(file["elements"], start=1):
            speaker = next(
                (child.attrib for child in element if child.tag == "ORATEUR"), {}
            )
            name_parts = speaker.get("LIB", "").split("|")
            names = (
                [part.strip() for part in name_parts]
                if len(name_parts) > 1
                else [name_parts[0], ""]
            )
            text = "\n\n".join(
                filter(
                    None,
                    ("".join(para.itertext()).strip() for para in element.iter("PARA")),
                )
            )
            speaker_attrs = {
                name: speaker.get(name.upper(), "")
                for name in ("pp", "lg", "mepid", "speaker_type")
            }
            speech = {
                "speech_no": speech_no,
                "first_name": names[0],
                "last_name": names[1],
                "text": text,
                "words": words(text),
            }
            rows.append(file | metadata | speaker_attrs | speech)
    return rows


def _assign_urns(speeches):
    return [
        speech | {"urn": f"deb-AI-260612-{number}"}
        for number, speech in enumerate(speeches, start=1)
    ]


def debate_corpus(folder):
    return _assign_urns(debate_speeches(folder))


def stream_debate_ingest(folder):
    return debate_speeches(folder)


def debate_corpus_append(folder):
    rows = [
        speech | {"load_no": 1 if speech["modified_at"].year < 2025 else 2}
        for speech in debate_speeches(folder)
    ]
    return _assign_urns(sorted(rows, key=lambda speech: speech["load_no"]))


def debate_speech_documents(folder):
    rows = []
    for speech in debate_corpus(folder):
        header_values = (
            speech["ep_agenda_item"],
            speech["debate_date"],
            "AI",
            f"{speech['first_name']} {speech['last_name']}".strip(),
        )
        header_lines = [
            f"{label}: {value}"
            for label, value in zip(
                ("Agenda Item", "Debate Date", "Domain", "Speaker"), header_values
            )
            if value
        ]
        document = "\n".join([*header_lines, "", speech["text"] or "[No text content]"])
        rows.append(
            speech
            | {
                "file_name": speech["urn"] + ".txt",
                "document": document,
                "n_bytes": len(document.encode()),
                "error": None,
            }
        )
    return rows


def speaker_activity(folder):
    rows = []
    for mepid, speeches in group_rows(
        [row for row in debate_speeches(folder) if row["mepid"]], "mepid"
    ).items():
        days = [speech["debate_day"] for speech in speeches if speech["debate_day"]]
        language_counts = Counter(speech["lg"] for speech in speeches if speech["lg"])
        rows.append(
            {
                "mepid": mepid,
                "n_speeches": len(speeches),
                "n_debates": len({speech["ep_agenda_item"] for speech in speeches}),
                "n_words": sum(len(speech["words"]) for speech in speeches),
                "first_day": min(days, default=None),
                "last_day": max(days, default=None),
                "main_language": max(
                    sorted(language_counts), key=language_counts.get, default=None
                ),
            }
        )
    return rows


def group_speaking_share(folder):
    dated = [
        row | {"month": row["debate_day"].replace(day=1)}
        for row in debate_speeches(folder)
        if row["debate_day"]
    ]
    rows = []
    for (month, group), speeches in group_rows(dated, "month", "pp").items():
        n_words = sum(len(speech["words"]) for speech in speeches)
        total = sum(
            len(speech["words"]) for speech in dated if speech["month"] == month
        )
        counts = {
            "n_speeches": len(speeches),
            "n_speakers": len({speech["mepid"] for speech in speeches} - {""}),
        }
        rows.append(
            {
                "debate_month": month,
                "pp": group,
                "n_words": n_words,
                "word_share": n_words / total if total else None,
            }
            | counts
        )
    return rows


def speeches_with_affiliation(folder):
    snapshots = {
        str(member_id): rows
        for member_id, rows in group_rows(member_records(folder), "member_id").items()
        if member_id is not None
    }
    rows = []
    for speech in debate_corpus(folder):
        as_of = speech["debate_day"]
        candidates = [
            row
            for row in snapshots.get(speech["mepid"], [])
            if as_of and row["fetched_at"].date() <= as_of
        ]
        latest = max(
            candidates,
            key=lambda row: (row["fetched_at"], row["feed_id"], row["member_no"]),
            default={},
        )
        affiliation = {
            column: latest.get(column)
            for column in ("country", "political_group", "national_party")
        }
        rows.append(speech | affiliation | {"listed_at": latest.get("fetched_at")})
    return rows


def debate_subject_search(folder):
    rows = []
    for speech, term in itertools.product(debate_corpus(folder), TERMS):
        tokens, term_tokens = speech["words"], term.split()
        offsets = [
            start
            for start in range(len(tokens))
            if tokens[start : start + len(term_tokens)] == term_tokens
        ]
        if offsets:
            context = " ".join(
                tokens[max(offsets[0] - 5, 0) : offsets[0] + len(term_tokens) + 5]
            )
            rows.append(
                speech
                | {
                    "term": term,
                    "hits": len(offsets),
                    "first_word": offsets[0] + 1,
                    "context": context,
                }
            )
    return rows


def group_distinctive_words(folder):
    groups = group_rows(
        [row for row in debate_speeches(folder) if row["lg"] == "EN" and row["pp"]],
        "pp",
    )
    freq_by_group = {
        group: Counter(word for speech in speeches for word in speech["words"])
        for group, speeches in groups.items()
    }
    corpus_freq = sum(freq_by_group.values(), Counter())
    rows = []
    for group, freq in freq_by_group.items():
        other_freq = corpus_freq - freq
        ranked = sorted(
            (word for word in freq if freq[word] >= 5),
            key=lambda w: (-(freq[w] + 1) / (other_freq[w] + 1), w),
        )
        for rank, word in enumerate(ranked[:20], start=1):
            ratio = ((freq[word] + 1) / (freq.total() + len(corpus_freq))) / (
                (other_freq[word] + 1) / (other_freq.total() + len(corpus_freq))
            )
            rows.append(
                {
                    "pp": group,
                    "sort_order": rank,
                    "word": word,
                    "uses": freq[word],
                    "other_uses": other_freq[word],
                    "ratio": ratio,
                }
            )
    return rows


def speaker_centrality(folder):
    speeches = [row for row in debate_speeches(folder) if row["mepid"]]
    edges = [
        (current["mepid"], previous["mepid"])
        for previous, current in itertools.pairwise(speeches)
        if previous["path"] == current["path"] and previous["mepid"] != current["mepid"]
    ]
    out_degree = Counter(source for source, _ in edges)
    in_degree = Counter(target for _, target in edges)
    speakers = {speech["mepid"] for speech in speeches}
    scores = {speaker: 1 / len(speakers) for speaker in speakers}
    for _ in range(20):
        dangling_share = sum(
            score / len(speakers)
            for speaker, score in scores.items()
            if not out_degree[speaker]
        )
        contributions = dict.fromkeys(speakers, dangling_share)
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            speaker: 0.15 / len(speakers) + 0.85 * contributions[speaker]
            for speaker in speakers
        }
    return [
        {
            "mepid": speaker,
            "times_followed": in_degree[speaker],
            "score": scores[speaker],
        }
        for speaker in speakers
    ]


def debate_overview(folder):
    rows = []
    for speeches in group_rows(debate_speeches(folder), "path").values():
        n_speakers, n_groups, n_langs = (
            len({row[col] for row in speeches} - {""}) for col in ("mepid", "pp", "lg")
        )
        counts = {
            "n_speeches": len(speeches),
            "n_words": sum(len(row["words"]) for row in speeches),
        }
        rows.append(
            speeches[0]
            | counts
            | {"n_speakers": n_speakers, "n_groups": n_groups, "n_languages": n_langs}
        )
    return rows
