import random
import re

import pytest
from pyspark.sql import functions as F

from civicmill.llm import jobs
from civicmill.llm.license_templates import TEMPLATES, LICENSE_TEXTS
from civicmill.llm.licenses import scan_licenses
from tests.helpers import get_executed_plan, read_rows, collect_sorted_tuples
from tests.llm.brute_force import windows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text

LICENSE_NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def test_detects_sample_notices_without_python_udf_or_shuffle(spark, sample_data):
    result = jobs.license_scan(spark, sample_data)
    licenses_by_doc = {row.doc_id: set(row.licenses) for row in result.collect()}
    for row in read_rows(sample_data, "documents"):
        assert licenses_by_doc[row["doc_id"]] >= {
            LICENSE_NOTICES[line]
            for line in row["text"].split("\n")
            if line in LICENSE_NOTICES
        }
        assert (
            not licenses_by_doc[row["doc_id"]]
            or "icense" in row["text"]
            or "rights" in row["text"]
        )
    assert set().union(*licenses_by_doc.values()) == set(LICENSE_NOTICES.values())
    plan = get_executed_plan(result)
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Exchange", "from_json")
    )


def test_every_template_is_its_own_best_match(spark):
    result = scan_licenses(
        documents(spark, [(doc_id, text) for doc_id, (_, text) in enumerate(TEMPLATES)])
    )
    assert collect_sorted_tuples(result.select("doc_id", "license", "dice")) == [
        (doc_id, name, 1.0) for doc_id, (name, _) in enumerate(TEMPLATES)
    ]


def test_detection_tolerates_comment_markers_copyright_holders_spelling_and_surrounding_text(
    spark,
):
    # The copyright holder is fictitious.
    header = "\n".join(
        f" * {line}"
        for line in [
            "Copyright (c) 2021 Ann Example",
            *LICENSE_TEXTS["BSD-3-Clause"].split("\n"),
        ]
    )
    texts = {
        "BSD-3-Clause": f"/*\n{header}\n */\n\n{random_text(1, 500)}",
        "MIT": f"{random_text(2, 900)}\n\n{LICENSE_TEXTS['MIT'].upper()}\n\n{random_text(3, 900)}",
        "Apache-2.0": LICENSE_TEXTS["Apache-2.0"]
        .replace("License", "Licence")
        .replace("this file", "these files"),
        "LicenseRef-All-Rights-Reserved": "Copyright 2020 Ann Example. All rights reserved.",
    }
    result = scan_licenses(documents(spark, list(enumerate(texts.values()))))
    assert collect_sorted_tuples(result.select("doc_id", "license")) == list(
        enumerate(texts)
    )


def spaced_clauses(name: str, bullet: str = r"\1") -> str:
    return re.sub(r"\n(\d\.)", rf"\n\n{bullet}", LICENSE_TEXTS[name])


def test_detects_single_sentence_and_multi_paragraph_licenses_in_prose(spark):
    # The copyright holder and the modified license texts are fictitious.
    holder = "Ann Example and Daughters Fine Widget Works of Nowhere in Particular nor"
    cases = [
        ("Released under the MIT License. See the manual.", ["MIT"]),
        ("Copyright 2020 Ann Example. Distributed under the ISC License.", ["ISC"]),
        (
            f"{random_text(4, 9)}. This work is licensed under the\nApache License, Version 2.0. {random_text(5, 9)}",
            ["Apache-2.0"],
        ),
        (spaced_clauses("BSD-2-Clause"), ["BSD-2-Clause"]),
        (spaced_clauses("BSD-3-Clause"), ["BSD-3-Clause"]),
        (spaced_clauses("BSD-2-Clause", "*"), ["BSD-2-Clause"]),
        (
            spaced_clauses("BSD-3-Clause").replace(
                "the copyright holder nor", f"\n{holder}\n"
            ),
            ["BSD-3-Clause"],
        ),
        (
            f"{LICENSE_TEXTS['MIT']}\n\n{spaced_clauses('BSD-2-Clause')}",
            ["BSD-2-Clause", "MIT"],
        ),
        ("Terms of the tool\nReleased under the MIT License. See the manual.", ["MIT"]),
        (
            "Please read this. This work is licensed under the\nterms agreed with each buyer.",
            [],
        ),
        (
            "The report was released under the rules of the house. No license is named.",
            [],
        ),
    ]
    texts = [
        f"{random_text(1, 400)}\n\n{text}\n\n{random_text(2, 400)}" for text, _ in cases
    ]
    result = scan_licenses(documents(spark, list(enumerate(texts))))
    assert dict(result.select("doc_id", "licenses").collect()) == {
        doc_id: names for doc_id, (_, names) in enumerate(cases)
    }


def test_job_detects_every_template_mid_sentence(spark, tmp_path):
    prefix = random_text(1, 200)
    suffix = random_text(2, 200)
    cases = [
        (f"{prefix} {' '.join(text.split()).rstrip('.')} {suffix}", [name])
        for name, text in TEMPLATES
    ]
    bsd_licenses = ["BSD-2-Clause", "BSD-3-Clause"]
    cases += [
        ("This code is released under the MIT License.", ["MIT"]),
        ("\n\n".join(map(spaced_clauses, bsd_licenses)), bsd_licenses),
    ]
    docs = documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual = {
        row.doc_id: (row.dice, row.licenses)
        for row in jobs.license_scan(spark, str(tmp_path)).collect()
    }
    assert actual == {doc_id: (1.0, names) for doc_id, (_, names) in enumerate(cases)}


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_size_bound_pruning_preserves_all_matches(spark, threshold):
    templates = [
        (f"l'{size}", random_text(size, size)) for size in (3, 4, 7, 13, 30, 31)
    ]
    rng = random.Random(0)
    texts = [
        " ".join(
            text.split()[rng.randrange(4) : rng.randrange(1, 40)]
            + random_text(seed, rng.randrange(5)).split()
        )
        for seed in range(60)
        for _, text in templates
    ]

    def compute_best_dice(text):
        text_bigrams = set(windows(text.split(), 2))
        template_bigrams = [
            set(windows(template.split(), 2)) for _, template in templates
        ]
        dice = max(
            2 * len(text_bigrams & bigrams) / (len(text_bigrams) + len(bigrams))
            for bigrams in template_bigrams
        )
        return dice if dice >= threshold else None

    result = scan_licenses(
        documents(spark, list(enumerate(texts))), templates, threshold
    )
    assert collect_sorted_tuples(result.select("doc_id", "dice")) == list(
        enumerate(map(compute_best_dice, texts))
    )


def test_edge_case_rows_have_no_matches(spark):
    docs = documents(spark, EDGE_CASE_ROWS).withColumns(
        {name: F.lit("own") for name in ("license", "matches", "words")}
    )
    result = scan_licenses(docs).select(
        "license", "dice", "licenses", "license_matches", "matches"
    )
    assert list(map(tuple, result.collect())) == [(None, None, [], [], "own")] * len(
        EDGE_CASE_ROWS
    )
    assert scan_licenses(docs, templates=[]).filter("license IS NOT NULL").count() == 0
    assert scan_licenses(documents(spark, [])).collect() == []


def run_license_detection(spark, texts: list[str]) -> list[tuple]:
    result = jobs.license_scan(
        spark, {"documents": documents(spark, list(enumerate(texts)))}
    )
    return [(row.licenses, row.dice) for row in result.orderBy("doc_id").collect()]


def test_ignores_shared_boilerplate_and_version_mismatches(spark):
    cases = {
        "This work is licensed under the\nterms agreed with each buyer.": [],
        "This work is licensed under the\nGNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        "This work is licensed under a Creative Commons Attribution-\nNonCommercial-NoDerivs 3.0 Unported License.": [],
        "This work is licensed under a Creative Commons Attribution-\nNonCommercial 4.0 International License.": [
            "CC-BY-NC-4.0"
        ],
        "This work is licensed under the Apache License, Version 1.1.": [],
        "This work is licensed under the GNU General Public License.": [],
    }
    assert [names for names, _ in run_license_detection(spark, list(cases))] == list(
        cases.values()
    )


def test_ignores_negated_notices_without_suppressing_other_matches(spark):
    cases = {
        "This work is not licensed under the MIT License.": [],
        "It isn't released under the MIT License, nor distributed under the ISC License.": [],
        "This work cannot be distributed under the\nApache License, Version 2.0.": [],
        "NOT LICENSED UNDER THE MIT LICENSE\nAll rights reserved.": [
            "LicenseRef-All-Rights-Reserved"
        ],
        "It is no longer released under the MIT License, but licensed under the ISC License.": [
            "ISC"
        ],
        "This is not a toy. Released under the MIT License.": ["MIT"],
        "A governor released under the MIT License.": ["MIT"],
        LICENSE_TEXTS["MPL-2.0"]: ["MPL-2.0"],
    }
    assert [names for names, _ in run_license_detection(spark, list(cases))] == list(
        cases.values()
    )


def test_scores_of_modified_mid_sentence_notices_match_brute_force(spark):
    def tokenize(text: str) -> list[str]:
        return re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))

    parsed_templates = [
        (name, tokenize(text), set(windows(tokenize(text), 2)))
        for name, text in TEMPLATES
    ]

    def score_passage(
        passage: list[str], name: str, template_words: list[str], bigrams: set
    ) -> float:
        shared = bigrams.intersection(passage_bigrams := set(windows(passage, 2)))
        if (score := 2 * len(shared) / (len(passage_bigrams) + len(bigrams))) < 0.8:
            return 0
        passes_name_check = len(template_words) > 24 or {*tokenize(name)} & {
            *template_words
        } <= {word for bigram in shared for word in bigram}
        is_unambiguous = all(
            other_name == name or bigrams <= other_bigrams or shared - other_bigrams
            for other_name, _, other_bigrams in parsed_templates
        )
        return score * (passes_name_check and is_unambiguous)

    def compute_best_dice(text: str) -> float | None:
        text_words, matches = tokenize(text), []
        for name, template_words, bigrams in parsed_templates:
            indexed_bigrams = enumerate(windows(text_words, 2))
            starts = {
                pos - windows(template_words, 2).index(bigram)
                for pos, bigram in indexed_bigrams
                if bigram in bigrams
            }
            candidates = [
                text_words[max(start, 0) : start + len(template_words) + extra_words]
                for start in starts
                for extra_words in range(3)
            ]
            score, passage = max(
                (score_passage(candidate, name, template_words, bigrams), candidate)
                for candidate in [text_words, *candidates]
            )
            if score:
                matches.append(
                    max(
                        (
                            score_passage(passage, *template),
                            template[0],
                            " ".join(passage),
                        )
                        for template in parsed_templates
                    )
                )
        nested_matches = [
            match
            for match in matches
            for other in matches
            if match[1] != other[1] and match[2] in other[2] != match[2]
        ]
        return max(
            (match[0] for match in matches if match not in nested_matches), default=None
        )

    rng, texts = random.Random(2), []
    for _, template_words, _ in parsed_templates[::2]:
        pos = rng.randrange(len(template_words))
        texts.append(
            " ".join(
                [
                    random_text(1, 30),
                    *template_words[:pos],
                    *["hereby"] * rng.randrange(3),
                    *template_words[pos + 1 :],
                    random_text(2, 30),
                ]
            )
        )
    detections = run_license_detection(spark, texts)
    assert [score for _, score in detections] == list(map(compute_best_dice, texts))
    assert sum(score is not None and score < 1 for _, score in detections) > 20


def test_match_count_stays_small_for_thousands_of_notices(spark):
    text = "\n".join(
        f"This work is licensed under the {['MIT', 'ISC'][n % 2]} License {n}"
        for n in range(8000)
    )
    row = scan_licenses(documents(spark, [(1, text)]), within_sentences=True).first()
    assert row.licenses == ["ISC", "MIT"] and len(row.license_matches) < 10
