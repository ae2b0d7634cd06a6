import math
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tenorline.llm.license_templates import (
    GNU_HEADER,
    default_templates,
    load_license_texts,
)
from tenorline.llm.licenses import match_best_templates, scan_licenses
from tenorline.operators.reshape import literal_table
from tests.llm.samples import CONFLICTING_COLUMNS, collect_by_doc_id, prose


def collect_licenses(spark, files):
    files_df = literal_table(
        spark, files, "doc_id long, repo string, path string, text string"
    )
    results = collect_by_doc_id(
        scan_licenses(files_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit(0))))
    )
    return {
        doc_id: (row["license"], row["evidence_id"], row["inherited"])
        for doc_id, row in results.items()
    }


def test_file_notice_overrides_license_inherited_from_nearest_directory(spark):
    # The notices and the copyright holder are synthetic test data.
    header = textwrap.indent(textwrap.fill(GNU_HEADER.format("General", 2), 60), "# ")
    files = [
        (
            1,
            "r",
            "LICENSE",
            "Copyright 2020 Example. All rights reserved.\n\nReleased under the MIT Licence.",
        ),
        (2, "r", "src/deep/main.py", prose(1, 50_000)),
        (
            3,
            "r",
            "vendor/COPYING.txt",
            "Licensed under the Apache License, Version 2.0.",
        ),
        (4, "r", "./vendor//lib/a.py", None),
        (5, "r", "vendor/lib/b.py", f"{header}\n#\n{prose(2, 300)}"),
        (
            6,
            "r",
            "vendored/license.py",
            "She renewed her driving license at the MIT office on a rainy Monday.",
        ),
        (7, "r", "secret/LICENSE.md", "Ask us first."),
        (8, "r", "secret/plan.txt", ""),
        (9, "other", "src/main.py", "text"),
        (10, "r", None, "text"),
        (
            11,
            None,
            None,
            f"{prose(3, 9000)}\nLicensed under CC BY-NC 4.0.\n{prose(4, 50)}",
        ),
        (12, None, "LICENSE-B", "All rights reserved."),
        (13, None, "LICENSE-A", "All rights reserved."),
        (14, None, "x/y", "text"),
        (None, "other", "LICENSE", "All rights reserved."),
    ]
    assert collect_licenses(spark, files + files[:2]) == {
        1: ("MIT", 1, False),
        2: ("MIT", 1, True),
        3: ("Apache-2.0", 3, False),
        4: ("Apache-2.0", 3, True),
        5: ("GPL-2.0", 5, False),
        6: ("MIT", 1, True),
        7: ("NOASSERTION", 7, False),
        8: ("NOASSERTION", 7, True),
        9: (None, None, False),
        10: (None, None, False),
        11: ("CC-BY-NC-4.0", 11, False),
        12: ("LicenseRef-Proprietary", 12, False),
        13: ("LicenseRef-Proprietary", 13, False),
        14: ("LicenseRef-Proprietary", 12, True),
    }


def test_each_template_matches_its_own_license(spark):
    templates = default_templates(spark).collect()
    detected = collect_licenses(
        spark,
        [(doc_id, "r", "a.txt", text) for doc_id, (_, text) in enumerate(templates)],
    )
    assert [detected[doc_id][0] for doc_id in range(len(templates))] == [
        name for name, _ in templates
    ]


def test_detects_license_from_full_text(spark):
    texts = load_license_texts()
    # Both variants are synthetic: one lacks its preamble, and the other has a related license's header.
    without_preamble = texts["CC0-1.0"][
        texts["CC0-1.0"].index("Statement of Purpose") :
    ]
    with_agpl_header = (
        texts["GPL-3.0"].split("TERMS AND CONDITIONS")[1]
        + "\n\n"
        + GNU_HEADER.format("Affero General", 3)
    )
    cases = [
        *texts.items(),
        ("CC0-1.0", without_preamble),
        ("AGPL-3.0", with_agpl_header),
    ]
    detected = collect_licenses(
        spark,
        [
            (doc_id, "r", f"{doc_id}/LICENSE", text)
            for doc_id, (_, text) in enumerate(cases)
        ],
    )
    assert [detected[doc_id][0] for doc_id in range(len(cases))] == [
        name for name, _ in cases
    ]


def test_template_scores_match_reference_cosine_similarity(spark):
    templates = {"A": "red fox red fox runs", "B": "red hen runs far", "C": "blue hen"}
    passages = ["red fox", "hen runs far far away", "blue hen red", "nothing known"]

    def count_terms(text: str) -> Counter:
        tokens = re.findall("[a-z]+", text)
        return Counter(
            tokens + [" ".join(bigram) for bigram in zip(tokens, tokens[1:])]
        )

    def compute_tfidf(text: str) -> Counter:
        doc_freq = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        weights = {
            t: (1 + math.log(n)) * math.log1p(3 / (doc_freq[t] or 3**0.5))
            for t, n in count_terms(text).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    matches = match_best_templates(
        literal_table(spark, enumerate(passages), "passage int, text string"),
        literal_table(spark, templates.items(), "license string, text string"),
    ).collect()
    assert sorted(row.passage for row in matches) == [0, 1, 2]
    for row in matches:
        passage_vector = compute_tfidf(passages[row.passage])
        cosines = {
            name: sum(
                passage_vector[term] * compute_tfidf(text)[term]
                for term in passage_vector
            )
            for name, text in templates.items()
        }
        assert (row.license, row.similarity) == (
            max(cosines, key=cosines.get),
            pytest.approx(max(cosines.values())),
        )


def test_empty_table_has_no_licenses(spark):
    assert collect_licenses(spark, []) == {}
