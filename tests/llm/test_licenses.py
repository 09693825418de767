"""Tests for license detection on synthetic text with exact, reworded and semantically changed notices."""

import random
import textwrap
import time

from chartspark.llm import licenses, queries
from chartspark.llm.license_templates import TEMPLATES, Template
from chartspark.llm.licenses import scan_licenses
from tests.llm.support import EDGE_CASE_DOCS, documents, prose
from tests.support import assert_rows_equal, to_dicts, read_stored_rows


def collect_notices(spark, texts, **options):
    scanned_df = scan_licenses(documents(spark, list(enumerate(texts))), **options)
    return [row["notices"] for row in to_dicts(scanned_df.orderBy("doc_id"))]


def test_each_template_matches_only_its_own_license(spark):
    def make_variants(seed, text):
        comment = textwrap.fill(
            text.upper(), 50, initial_indent="# ", subsequent_indent="# "
        )
        return text, f"{prose(seed, seed * 50)}\n{comment}\n{prose(seed)}"

    texts = [
        text
        for n, template in enumerate(TEMPLATES)
        for text in make_variants(n, template.text)
    ]
    for i, (text, (notice,)) in enumerate(zip(texts, collect_notices(spark, texts))):
        assert notice["license_id"] == TEMPLATES[i // 2].license_id
        assert (notice["similarity"], notice["missing"], notice["added"]) == (1, [], [])
        assert notice["saved_bytes"] > 0
        assert text[notice["start"] : notice["end"]] == notice["wording"]


def test_reports_missing_and_added_words(spark):
    (mit_text,) = (
        t.text for t in TEMPLATES if t.text.startswith("Permission is hereby")
    )
    reworded = mit_text.replace("any person", "any kind soul").replace(
        "sublicense, ", ""
    )
    ((notice,),) = collect_notices(spark, [f"{prose(1)} {reworded} {prose(2)}"])
    assert notice["license_id"] == "MIT"
    assert (notice["missing"], notice["added"]) == (
        ["person", "sublicense"],
        ["kind", "soul"],
    )


def test_rejects_near_matches_with_different_meaning(spark):
    texts = [
        "This is not licensed under the MIT License.",
        "Released under the Moonbeam License.",
        "Licensed under the Apache License, Version 1.1.",
        "Licensed under the GNU Lesser General Public License, version 2.",
        "Licensed under CC BY-NC 3.0.",
        "Some rights reserved. A table is reserved, and you need a driving licence and permission.",
        "license " * 20_000,
        *(text for _, text in EDGE_CASE_DOCS),
    ]
    assert collect_notices(spark, texts) == [[]] * len(texts)


def test_finds_all_notices_in_long_text_in_order(spark):
    footer = "Distributed under the MIT licence. All rights reserved. " * 2
    (notices,) = collect_notices(
        spark, [f"Licensed under CC BY-SA 4.0 {prose(1, 70_000)} {footer}"]
    )
    expected = ["CC-BY-SA-4.0", *["MIT", "LicenseRef-All-Rights-Reserved"] * 2]
    assert [notice["license_id"] for notice in notices] == expected


def test_detects_spdx_tags_in_source_files(spark):
    tags = [
        "LGPL-2.1-or-later",
        "GPL-2.0-only",
        "CC-BY-NC-SA-4.0",
        "Apache-1.1",
        "Zlib",
    ]
    texts = [f"/* SPDX-License-Identifier: {tag} */\nint main(void);" for tag in tags]
    actual = [
        [notice["license_id"] for notice in notices]
        for notices in collect_notices(spark, texts)
    ]
    assert actual == [
        ["LGPL-2.1"],
        ["GPL-2.0"],
        ["CC-BY-NC-SA-4.0"],
        ["Apache-1.1"],
        ["Zlib"],
    ]


def test_handles_spdx_expressions_negations_and_abbreviations(spark):
    cc_template = (
        "licensed under a Creative Commons Attribution-{} 4.0 International License"
    )
    cases = {
        "SPDX-License-Identifier: Apache-2.0 AND CC-BY-NC-4.0": [
            "Apache-2.0",
            "CC-BY-NC-4.0",
        ],
        "SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR MIT": [
            "GPL-2.0",
            "MIT",
        ],
        "SPDX-License-Identifier: MIT-0": ["MIT-0"],
        "SPDX-License-Identifier: BSD-3-Clause-No-Nuclear": ["BSD-3-Clause-No-Nuclear"],
        "Licensed under the MIT-0 License.": [],
        "This isn't licensed under the MIT License.": [],
        "It is no longer licensed under the MIT License.": [],
        "# It is not\n# licensed under the MIT License.": [],
        "It is not, and never was, in any way licensed under the MIT License.": [],
        "It is not for sale but licensed under the MIT License.": ["MIT"],
        "Do not copy\nAll rights reserved": ["LicenseRef-All-Rights-Reserved"],
        cc_template.format("NonCommercial"): ["CC-BY-NC-4.0"],
        cc_template.format("Non-Commercial"): [],
        "Licensed under the GPLv3.": ["GPL-3.0"],
        "License: MIT": ["MIT"],
        "License: ask us. MIT students need no license.": [],
        "Distributed under CC BY-NC 4.0": ["CC-BY-NC-4.0"],
        "Shared under CC BY-NC 4.0": ["CC-BY-NC-4.0"],
    }
    actual = (
        [n["license_id"] for n in notices] for notices in collect_notices(spark, cases)
    )
    assert dict(zip(cases, actual)) == cases


def test_scanner_matches_exhaustive_template_alignment():
    class ExhaustiveScanner(licenses._LicenseScanner):
        def _confirmed(self, words):
            candidates = (
                template
                for template in compiled_templates
                if template._required <= set(words)
            )
            alignments = (
                template.align(words, i, 0)
                for template in candidates
                for i in range(len(words))
            )
            return filter(None, alignments)

    compiled_templates = [
        licenses._CompiledTemplate(template, 0.8) for template in TEMPLATES
    ]
    scanners = (licenses._LicenseScanner(TEMPLATES, 0.8), ExhaustiveScanner([], 0.8))
    rng = random.Random(0)
    match_count = 0
    for template in compiled_templates:
        words = list(template.words)
        for i in rng.sample(range(len(words)), rng.randint(0, len(words) // 8 + 1)):
            words[i] = rng.choice(["", "other", f"{words[i]} more"])
        tokens = tuple(" ".join(["kalo", *words, "mine"]).split())
        actual, expected = (
            [(a.license_id, a.merit) for a in scanner._winners(tokens)]
            for scanner in scanners
        )
        assert actual == expected
        match_count += len(expected)
    assert len(compiled_templates) / 2 < match_count < len(compiled_templates)


def test_scans_megabyte_of_license_keywords_within_time_limit():
    scanner = licenses._LicenseScanner(TEMPLATES, 0.8)
    rng = random.Random(0)
    keywords = rng.choices(sorted(scanner._by_cue), k=75_000)
    text = " ".join(f"{keyword} w{n}" for n, keyword in enumerate(keywords))
    start_time = time.process_time()
    assert scanner(text) == []
    assert len(text) > 10**6
    assert time.process_time() - start_time < 20


def test_custom_template_matches_without_license_keywords(spark):
    custom_templates = [
        Template("Postcard", "Anyone who mails us a picture may keep this program.")
    ]
    ((notice,),) = collect_notices(
        spark,
        [custom_templates[0].text.replace("picture ", "")],
        templates=custom_templates,
    )
    assert notice["license_id"] == "Postcard"


def test_query_finds_license_notices_in_sample_data(spark, sample_dir):
    phrases = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "Released under the MIT License",
    }
    docs = read_stored_rows(sample_dir, "documents")
    expected = [
        (d["doc_id"], license_id)
        for d in docs
        for license_id in phrases
        if phrases[license_id] in d["text"]
    ]
    notices_df = queries.license_scan(spark, sample_dir).selectExpr(
        "doc_id", "inline(notices)"
    )
    assert expected
    assert_rows_equal(
        notices_df.filter("similarity = 1").select("doc_id", "license_id").distinct(),
        expected,
    )
