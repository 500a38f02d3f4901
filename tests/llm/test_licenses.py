"""Tests for license detection by ordered sentence matching. All notices are synthetic."""

from tests.llm.corpus import (
    check_operator_contract,
    collect_by_doc_id,
    make_documents_df,
    prose,
)
from tests.plans import get_executed_plan
from tillbook.llm import queries
from tillbook.llm.licenses import scan_licenses

BSD_GRANT = """Copyright (c) 2020 A. Nobody. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright\n * notice.\n"
)
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice;\n"
)
BSD_ADVERTISING_CLAUSE = " * 3. All advertising materials mentioning features or use of this software must.\n"
BSD_ENDORSEMENT_CLAUSE = """ * Neither name may be used to endorse or promote products derived from this
 * software without specific prior written permission.
"""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
MIT_NOTICE = (
    "The above notice and this permission notice shall be included in all copies. "
)
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'

LICENSES_BY_NOTICE = {
    BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE: ["BSD-2-Clause"],
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ADVERTISING_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: ["BSD-4-Clause"],
    BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE: ["all-rights-reserved"],
    MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER: ["MIT"],
    MIT_GRANT + WARRANTY_DISCLAIMER: ["MIT-0"],
    MIT_GRANT + "A licence fee is due. " + MIT_NOTICE: [],
    "Licensed under the Apache License, Version 2.0 (the\n# 'License');": [
        "Apache-2.0"
    ],
    "RELEASED UNDER THE MIT LICENCE. Released under the MIT License.": ["MIT"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "You can redistribute it under the terms of the GNU Lesser General Public License as published "
    "by the Free Software Foundation; either version 2.1 of the License, or (at your option) any "
    "later version.": ["LGPL-2.1-or-later"],
    "Name: thing\nLicense: GPLv2+\nSize: 3": ["GPL-2.0-or-later"],
    "// SPDX-License-Identifier: Apache-2.0 OR MIT\nint main() {}": [
        "Apache-2.0",
        "MIT",
    ],
    "It is subject to the terms of the Mozilla Public License, v. 2.0. Enjoy.": [
        "MPL-2.0"
    ],
    "All rights reserved. Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Available under a Creative Commons Attribution-ShareAlike License": ["CC-BY-SA"],
    "This is free and unencumbered software released into the public domain.": [
        "Unlicense"
    ],
    "This is not licensed under the MIT License.": [],
    "They studied under MIT professors, who had a driving licence.": [],
    f"{prose(1, 100_000)}\nAll rights reserved.": ["all-rights-reserved"],
}


def test_identifies_licenses_from_notices(spark):
    actual = collect_by_doc_id(
        scan_licenses(make_documents_df(spark, list(LICENSES_BY_NOTICE)))
    )
    assert [
        actual[doc_id].licenses for doc_id in range(len(LICENSES_BY_NOTICE))
    ] == list(LICENSES_BY_NOTICE.values())
    assert all(row.license == next(iter(row.licenses), None) for row in actual.values())
    assert actual[6].sentence_ids == ["mit_grant", "unknown", "mit_notice"]


def test_handles_edge_case_rows(spark):
    for row in check_operator_contract(spark, scan_licenses).values():
        assert (row.license, row.licenses, row.sentence_ids) == (None, [], [])


def test_query_detects_licenses_without_python_udfs_or_shuffle(
    spark, sample_dir, sample
):
    license_by_phrase = {
        "Apache License": "Apache-2.0",
        "MIT License": "MIT",
        "General Public License": "GPL-3.0-only",
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": "all-rights-reserved",
    }
    result_df = queries.license_scan(spark, sample_dir)
    node_names = " ".join(node.nodeName() for node in get_executed_plan(result_df))
    assert not any(
        keyword in node_names for keyword in ("Python", "Arrow", "Pandas", "Exchange")
    )
    for doc_id, row in collect_by_doc_id(result_df).items():
        assert set(row.licenses) == {
            license_by_phrase[phrase]
            for phrase in license_by_phrase
            if phrase in sample[doc_id]["text"]
        }
