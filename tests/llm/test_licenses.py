import random
import re
from pathlib import Path

import pytest

from shelfcast.llm import queries
from shelfcast.llm.license_templates import (
    BSD_CONDITIONS,
    STANDARD_TEMPLATES,
    LicenseTemplate,
)
from shelfcast.llm.licenses import BandingConfig, find_licenses
from tests.llm.support import (
    DOC_SCHEMA,
    make_text,
    run_sql,
    add_conflicting_columns,
    make_words,
)
from tests.support import assert_rows

LICENSE_TEXTS_DIR = Path("/usr/share/common-licenses")


def get_shingles(text, width=5):
    tokens = re.findall(r"\w+", text.lower())
    return {tuple(tokens[n : n + width]) for n in range(len(tokens) - width + 1)}


def names(row):
    return [match.license for match in row.license_matches]


@pytest.mark.parametrize("banding", [BandingConfig(), BandingConfig(rows_per_band=2)])
def test_matches_equal_brute_force_containment(table, banding):
    rng, texts = random.Random(1), []
    templates = [LicenseTemplate(f"L{n}", make_text(n, 1000 + n)) for n in (9, 30, 70)]
    for seed in range(150):
        edited = rng.choice(templates).text.split()
        for _ in range(seed % 4):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randrange(2)] = ["other"] * rng.randrange(3)
        texts.append(
            " ".join(
                [*make_words(seed % 23, seed), *edited, *make_words(seed % 7, -seed)]
            ).title()
        )
    result = find_licenses(
        table(enumerate(texts), DOC_SCHEMA), templates=templates, banding=banding
    )
    containment_scores = [
        (
            n,
            name,
            len(get_shingles(template_text) & get_shingles(text))
            / len(get_shingles(template_text)),
        )
        for n, text in enumerate(texts)
        for name, template_text, _ in templates
    ]
    expected = [row for row in containment_scores if row[2] >= 0.8]
    assert 60 < len(expected) < 140
    assert_rows(result.selectExpr("doc_id", "inline(license_matches)"), expected)


def test_each_standard_template_matches_only_its_own_license(table):
    notices = enumerate(template.text for template in STANDARD_TEMPLATES)
    texts = [f"{make_text(n, n)}\n{notice}. {make_text(9, n)}" for n, notice in notices]
    for row in find_licenses(table(enumerate(texts), DOC_SCHEMA)).collect():
        assert ",".join(names(row)) == STANDARD_TEMPLATES[row.doc_id].license


def test_detects_licenses_in_notices(table):
    gnu_notice = (
        "under the GNU {} Public License as published by the Free Software Foundation"
    )
    endorsement_clause = (
        " * Neither the name of Example Ltd. nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written "
        "permission."
    )
    bulleted_bsd = BSD_CONDITIONS.replace("1.", "*").replace("2.", "*")
    expected = {
        gnu_notice.format("General")
        + "; either version 1, or (at your option) any later": ["GPL-1.0"],
        gnu_notice.format("General") + "; either version 2 of the License": ["GPL-2.0"],
        gnu_notice.format("General") + ", version 3.": ["GPL-3.0"],
        gnu_notice.format("General") + ", either version 4": [],
        gnu_notice.format("Lesser General")
        + ", either version 3 of the License": ["LGPL-3.0"],
        "GNU General Public License version 2 or GNU Lesser General Public License version 3": [
            "GPL-2.0",
            "LGPL-3.0",
        ],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1": [],
        bulleted_bsd + " THIS SOFTWARE IS PROVIDED AS IS": ["BSD-2-Clause"],
        bulleted_bsd + endorsement_clause: ["BSD-3-Clause"],
        f"{bulleted_bsd}{endorsement_clause} {make_text(200, 1)} {bulleted_bsd}": [
            "BSD-2-Clause",
            "BSD-3-Clause",
        ],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "# SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "SPDX-License-Identifier: Apache-1.1": [],
    }
    result = find_licenses(table(enumerate(expected), DOC_SCHEMA)).collect()
    assert {row.text: names(row) for row in result} == expected


@pytest.mark.skipif(
    not LICENSE_TEXTS_DIR.is_dir(), reason="The system has no license texts"
)
def test_detects_licenses_in_full_license_texts(table):
    expected = {
        "Apache-2.0": ["Apache-2.0"],
        "BSD": ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"],
        "CC0-1.0": ["CC0-1.0"],
        "GPL-2": ["GPL-2.0"],
        "GPL-3": ["GPL-3.0"],
        "LGPL-2.1": ["LGPL-2.1"],
        "LGPL-3": ["LGPL-3.0"],
        "MPL-2.0": ["MPL-2.0"],
    }
    texts = [(name, (LICENSE_TEXTS_DIR / name).read_text()) for name in expected]
    result = find_licenses(table(texts, "file string, text string")).collect()
    assert {row.file: names(row) for row in result} == expected


def test_ties_break_by_name_and_templates_match_independently(table):
    template_texts = {
        "B": make_text(12, 1),
        "A": make_text(12, 1),
        "Short": "free for any use",
        "Word": "gratis",
    }
    docs = table(
        [
            (1, make_text(12, 1)),
            (2, "any use for free gratis"),
            (3, "Free for any use"),
        ],
        DOC_SCHEMA,
    )
    result = find_licenses(
        docs, templates=[LicenseTemplate(*pair) for pair in template_texts.items()]
    )
    expected = [(1, "A", 1.0), (2, "Word", 1.0), (3, "Short", 1.0)]
    assert_rows(result.selectExpr("doc_id", "inline(license_matches)"), expected)


def test_banding_meets_recall_guarantee():
    for banding, min_shingles in [
        (BandingConfig(), 1),
        (BandingConfig(), 30),
        (BandingConfig(12, 4, 3, 0.99), 2),
    ]:
        similarity = min(min_shingles, banding.piece) / banding.window
        miss_probability = (1 - similarity**banding.rows_per_band) ** banding.n_bands(
            min_shingles
        )
        assert miss_probability <= 1 - banding.probability


def test_find_licenses_handles_edge_cases(table, either_join):
    expected = {
        None: [],
        "": [],
        "rights": [],
        "No rights are reserved under any license.": [],
        "UNDER\tthe (MIT) license; all rights reserved": [
            "LicenseRef-All-Rights-Reserved",
            "MIT",
        ],
        make_text(100_000, 1) + " Licensed under CC BY-NC 4.0": ["CC-BY-NC-4.0"],
    }
    docs = table([(None, text) for text in expected] * 2, DOC_SCHEMA)
    result = find_licenses(
        add_conflicting_columns(docs, "license_matches", "key", "words")
    ).collect()
    assert len(result) == 2 * len(expected)
    assert all(names(row) == expected[row.text] and row.key == "key" for row in result)
    assert_rows(find_licenses(table([], DOC_SCHEMA)), [])
    with pytest.raises(ValueError, match="needs a word"):
        find_licenses(docs, templates=[LicenseTemplate("none", "...")])


def test_handles_many_repeated_notices_and_long_template(table):
    short_template = LicenseTemplate("S", make_text(12, 1))
    long_template = LicenseTemplate("L", make_text(6000, 2))
    docs = table(
        [
            (1, f"{short_template.text} and " * 20_000),
            (2, f"{make_text(999, 3)} {long_template.text}"),
        ],
        DOC_SCHEMA,
    )
    result = find_licenses(docs, templates=[short_template, long_template])
    expected = [(1, "S", 1.0), (2, "L", 1.0)]
    assert_rows(result.selectExpr("doc_id", "inline(license_matches)"), expected)


def test_license_scan_detects_notices_in_sample_data(spark, sample_dir):
    key_phrases = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    expected = [
        (
            doc["doc_id"],
            ",".join(
                name for name, phrase in key_phrases.items() if phrase in doc["text"]
            ),
        )
        for doc in run_sql("FROM documents", sample_dir).to_pylist()
    ]
    assert_rows(
        queries.license_scan(spark, sample_dir).select("doc_id", "licenses"), expected
    )
