from __future__ import annotations

from collections import Counter

from pegflow.llm.license_rules import RULES, SENTENCES
from pegflow.llm.license_scan import find_licenses
from pegflow.llm.queries import document_licenses
from tests.llm.corpora import make_docs_df, edge_case_rows, read_stored_rows

# Abridged license texts with fictional copyright holders.
BSD_TEMPLATE = """/*
 * Copyright (c) 2020, Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or
 * without modification, are permitted if these conditions are met:
 * 1. Redistributions of source code must retain this notice.
 * 2. Redistributions in binary form must reproduce this notice.
{clause} *
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS".
 */"""
BSD_THIRD_CLAUSE = " * 3. No name may be used to endorse or promote products derived from this software.\n"
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy. "
)
MIT_CONDITION = "The above copyright notice and this permission notice shall be\nincluded in all copies. "
MIT_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS". '
FILLER = "Some other sentence. "

CASES = {
    BSD_TEMPLATE.format(clause=BSD_THIRD_CLAUSE): (["BSD-3-Clause"], "permissive"),
    BSD_TEMPLATE.format(clause=""): (["BSD-2-Clause"], "permissive"),
    MIT_GRANT + MIT_CONDITION + MIT_DISCLAIMER: (["MIT"], "permissive"),
    MIT_GRANT + MIT_DISCLAIMER: (["MIT-0"], "permissive"),
    MIT_GRANT + FILLER * 3 + MIT_CONDITION + MIT_DISCLAIMER: (["MIT"], "permissive"),
    MIT_GRANT + FILLER * 4 + MIT_CONDITION + MIT_DISCLAIMER: ([], "unknown"),
    MIT_DISCLAIMER + MIT_CONDITION + MIT_GRANT: ([], "unknown"),
    "# You can modify it under the terms of the GNU General Public License as published by\n"
    "# the Free Software Foundation; either version 2, or (at your option) any later version.": (
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    "Subject to the terms of the Mozilla Public Licence, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "RELEASED!! under the MIT License.": ([], "none"),
    "Released%%% under$$$ the&&& MIT### License.***": (["MIT"], "permissive"),
    "Available under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 licence": (
        ["CC-BY-NC-SA-4.0"],
        "noncommercial",
    ),
    "This is not licensed under the MIT License. We discussed the GNU General Public License.": (
        [],
        "none",
    ),
    f"Licensed under GPLv3. {FILLER * 20_000}Tous droits réservés.": (
        ["All-Rights-Reserved", "GPL-3.0-only"],
        "proprietary",
    ),
}

NOTICES = {
    "All rights reserved.": "All-Rights-Reserved",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Released under the MIT License.": "MIT",
}


def test_rules_reference_exactly_the_defined_sentences():
    assert {name for rule in RULES for name in rule.sentences} == {
        sentence.name for sentence in SENTENCES
    }


def test_matching_requires_sentence_order_and_proximity(spark):
    rows = [*enumerate(CASES), *edge_case_rows()]
    result = find_licenses(make_docs_df(spark, rows)).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    for row in result:
        assert (row.licenses, row.license_category) == CASES.get(
            row.text, ([], "none")
        ), row.license_sentences


def test_query_finds_all_notices_without_false_positives(spark, source):
    texts = dict(read_stored_rows(source))
    licenses_by_doc = {
        row.doc_id: set(row.licenses)
        for row in document_licenses(spark, source).collect()
    }
    assert set().union(*licenses_by_doc.values()) == set(NOTICES.values())
    for doc_id, text in texts.items():
        assert licenses_by_doc[doc_id] >= {
            name for notice, name in NOTICES.items() if notice in text
        }
        assert (
            not licenses_by_doc[doc_id]
            or "licens" in text.lower()
            or "reserved" in text.lower()
        )
