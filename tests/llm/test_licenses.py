"""Test notices are synthetic and based on the opening words of the standard license texts."""

import random

import regex
from pyspark.sql import functions as F

from spindlewatch.llm import queries
from spindlewatch.llm.license_rules import RULES, SENTENCES, USAGES
from spindlewatch.llm.licenses import REWRITES, SENTENCE_END, with_licenses
from tests.llm import made_up
from tests.llm.made_up import collect_column, prose

BSD_GRANT = """/* Copyright (c) 2020 Nobody. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY = " * 2. Redistributions in binary form must\n *    reproduce the above copyright notice.\n"
BSD_ENDORSEMENT = " * 3. No name may be used to endorse or promote products derived from this software.\n"
MIT_GRANT = (
    "# Permission is hereby granted, free of charge, to any person obtaining a copy.\n"
)
MIT_NOTICE = (
    "# The above copyright notice and this permission notice shall be included.\n"
)
WARRANTY_DISCLAIMER = (
    '# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
)

NOTICES = {
    BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_ENDORSEMENT: ["BSD-3-Clause"],
    BSD_GRANT + BSD_SOURCE + BSD_BINARY + WARRANTY_DISCLAIMER: ["BSD-2-Clause"],
    BSD_GRANT + BSD_BINARY + BSD_SOURCE: ["All-Rights-Reserved"],
    MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER: ["MIT"],
    MIT_GRANT + WARRANTY_DISCLAIMER: ["MIT-0"],
    MIT_GRANT + "One. Two. " + MIT_NOTICE: ["MIT"],
    MIT_GRANT + "One. Two. Three. " + MIT_NOTICE: [],
    "You can redistribute it and/or modify\nit under the terms of the GNU General Public Licence as published by\n"
    "the Free Software Foundation; either version 2 of the Licence.": ["GPL-2.0"],
    "Released under GPLv3": ["GPL-3.0"],
    "Distributed under the GPL.": ["GPL"],
    "// SPDX-License-Identifier: LGPL-2.1": ["LGPL-2.1"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "Licensed under CC BY-NC-SA 4.0!!": ["CC-BY-NC-SA"],
    "Licensed under a Creative Commons Attribution 4.0 License.": ["CC-BY"],
    "This is not licensed under the MIT License.": [],
    "This code isn't released under the MIT License.": [],
    "It has not yet been released under the GPL, but is available under the ISC licence.": [
        "ISC"
    ],
    "It is not only released under the GPL.": ["GPL"],
    "The papers are published under MIT Press.": [],
    "# SPDX-License-Identifier: MIT\nimport nothing": ["MIT"],
    "SPDX-License-Identifier: MIT AND GPL-3.0-only": ["GPL-3.0", "MIT"],
    "SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0 OR ISC)": [
        "GPL-2.0",
        "ISC",
    ],
    "Licensed under the MIT License or the Apache License, Version 2.0.": [
        "Apache-2.0",
        "MIT",
    ],
    "Available under either of MIT, MPL 2.0 and LGPL v3.": [
        "LGPL-3.0",
        "MPL-2.0",
        "MIT",
    ],
    "Released under the MIT License by people who dislike the GPL.": ["MIT"],
    "They studied at MIT and were released under mitigating circumstances.": [],
    prose(1, 50_000) + ". Released under the MIT License.": ["MIT"],
    "": [],
    None: [],
}


def test_detects_licenses_from_sentence_sequences(spark):
    assert collect_column(
        with_licenses(made_up.make_documents(spark, NOTICES)), "licenses"
    ) == list(NOTICES.values())


def test_multiple_licenses_return_strictest_usage_and_evidence(spark):
    text = "Text is licensed under CC BY-NC 4.0. Code is released under the MIT License. Released under MIT."
    result_df = with_licenses(
        made_up.make_documents(spark, [text, "Nothing."]).withColumn(
            "licenses", F.lit(1)
        )
    )
    assert sorted(result_df.drop("text").collect()) == [
        (
            0,
            ["MIT", "CC-BY-NC"],
            "restricted",
            ["under_CC-BY-NC", "under_MIT", "under_MIT"],
        ),
        (1, [], "unknown", []),
    ]


def test_rules_reference_only_known_sentences():
    referenced_names = {
        name.rstrip("?") for rule in RULES for name in rule.sentences.split()
    }
    assert referenced_names == {sentence.name for sentence in SENTENCES} - {
        "grant_denied"
    }


def plain_licenses(text):
    """Return the licenses and strictest usage of a text, as a pure-Python reference for `with_licenses`."""
    sequence, matched_rules = "", []
    for sentence in regex.split(
        SENTENCE_END, (text or "").lower().replace("licenc", "licens")
    ):
        for pattern, replacement in REWRITES:
            sentence = regex.sub(pattern, replacement.replace("$1", r"\1"), sentence)
        matches = (
            (regex.search(rf"\b(?:{known.pattern})\b", sentence.strip()), known.name)
            for known in SENTENCES
        )
        sorted_matches = sorted(
            (match.start(), name) for match, name in matches if match
        )
        sequence += "".join(f"<{name}>" for _, name in sorted_matches) or "<?>"
    for rule in RULES:
        if regex.search(rule.sequence_pattern(), sequence) and not (
            rule.fallback and matched_rules
        ):
            sequence, matched_rules = regex.sub(
                rule.sequence_pattern(), "<>", sequence
            ), [*matched_rules, rule]
    usage = max(
        (rule.usage for rule in matched_rules), key=USAGES.index, default="unknown"
    )
    return list(dict.fromkeys(rule.license for rule in matched_rules)), usage


def test_random_notice_combinations_match_reference(spark):
    rng, parts = random.Random(0), [
        notice for notice in NOTICES if notice and len(notice) < 1000
    ]
    parts += [
        BSD_GRANT,
        BSD_SOURCE,
        BSD_BINARY,
        MIT_GRANT,
        MIT_NOTICE,
        WARRANTY_DISCLAIMER,
        "Nothing here.",
        "\n\n",
    ]
    texts = [" ".join(rng.choices(parts, k=rng.randint(1, 5))) for _ in range(300)]
    result_df = with_licenses(made_up.make_documents(spark, texts)).select(
        "doc_id", "licenses", "license_usage"
    )
    assert [row[1:] for row in sorted(result_df.collect())] == list(
        map(plain_licenses, texts)
    )


def test_license_findings_match_sample_license_lines(
    spark, medium_data, sample_documents
):
    lines = {
        "GPL-3.0": "GNU General Public License, version 3",
        "Apache-2.0": "Apache License, Version 2.0",
        "MIT": "MIT License",
        "CC-BY-NC": "CC BY-NC 4.0",
        "All-Rights-Reserved": "All rights reserved",
    }
    expected = {
        row["doc_id"]: [name for name in lines if lines[name] in row["text"]]
        for row in sample_documents
    }
    assert {
        row.doc_id: row.licenses
        for row in queries.license_findings(spark, medium_data).collect()
    } == expected
