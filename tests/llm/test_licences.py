"""Tests for licence detection. Copyright holders are fictional and the notices are abridged."""

import re

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, get_sample_dir, to_sorted_tuples
from trastienda.llm.licence_rules import RULES, SENTENCE_PATTERNS, LicenceRule
from trastienda.llm.licences import licence_scan, scan_licences

BSD_2 = """/* Copyright (c) 2020 Example Ltd
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of the holder nor the names of its contributors
 *    may be used to endorse or promote products without prior written permission.
"""
MIT_PERMISSION = "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of\n# It.\n"
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
WARRANTY_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT\nWARRANTY OF ANY KIND. '
)
GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{}General Public License as published by the Free Software Foundation, either version {} of the License."""

CASES = {
    BSD_2: ["BSD-2-Clause"],
    BSD_2 + BSD_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    MIT_PERMISSION + MIT_NOTICE + WARRANTY_DISCLAIMER: ["MIT"],
    MIT_PERMISSION + "Candles burn slowly. " + MIT_NOTICE: ["MIT"],
    MIT_PERMISSION + WARRANTY_DISCLAIMER: ["MIT-0"],
    MIT_NOTICE + MIT_PERMISSION: [],
    MIT_PERMISSION + "No licence is given for evil. " + MIT_NOTICE: [],
    GPL.format("", 2): ["GPL-2.0"],
    GPL.format("Lesser ", 3): ["LGPL"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "no full stop here\nThis work is licensed under the GNU General Public Licence, version 3.": [
        "GPL-3.0"
    ],
    "// SPDX-License-Identifier: Apache-2.0\nint main() {}": ["Apache-2.0"],
    "Released under the MIT License. Licensed under CC BY-NC 4.0. RELEASED  UNDER THE MIT LICENSE": [
        "CC-BY-NC",
        "MIT",
    ],
    "Licensed under a Creative Commons Attribution-ShareAlike 4.0 License.": [
        "CC-BY-SA"
    ],
    "It is not licensed under the MIT License. The text is not released under CC BY.": [],
    "Released under the mitigation plan.": [],
    "word. " * 200_000 + "All rights reserved.": ["All-Rights-Reserved"],
    "license" + "\n" * 300_000 + " " * 300_000: [],
    **dict.fromkeys(EDGE_CASE_TEXTS, []),
}


def test_detects_licences_from_sentence_sequence(spark):
    rows = index_by_id(
        scan_licences(
            with_conflicting_columns(
                documents(spark, CASES), "licence", "found", "sentence_ids"
            )
        )
    )
    for doc_id, expected in enumerate(CASES.values()):
        assert (doc_id, rows[doc_id]["licences"]) == (doc_id, expected)
        assert rows[doc_id]["licence"] == next(iter(expected), None)
    assert (rows[6]["sentence_ids"], rows[6]["n_unknown"]) == (
        ["mit_permission", "unknown", "mit_notice"],
        1,
    )
    assert rows[list(CASES).index(None)]["sentence_ids"] == []


def test_supports_custom_sentence_patterns_and_rules(spark):
    docs_df = documents(spark, ["For STAFF only! Do not copy, staff."])
    patterns = {"staff": "for staff only", "copy": "do not copy"}
    rule = LicenceRule("Own", "internal", "staff copy")
    result_df = scan_licences(docs_df.union(docs_df), patterns, [rule], ["staff"])
    assert to_sorted_tuples(result_df, "licence", "category") == 2 * [
        ("Own", "internal")
    ]


def test_rules_reference_exactly_the_defined_sentence_patterns():
    assert {
        name for rule in RULES for name in re.findall(r"\w+", rule.sentences)
    } == set(SENTENCE_PATTERNS)


def test_scans_sample_corpus_without_python_udfs_or_shuffle(spark):
    licence_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "GNU General": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC",
    }
    licence_by_phrase["All rights reserved"] = "All-Rights-Reserved"
    result_df = licence_scan(spark, get_sample_dir("sf0.01"))
    actual = {
        doc_id: set(row["licences"]) for doc_id, row in index_by_id(result_df).items()
    }
    rows = read_sample_rows("documents")
    assert actual == {
        row["doc_id"]: {
            name for phrase, name in licence_by_phrase.items() if phrase in row["text"]
        }
        for row in rows
    }
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result_df))
