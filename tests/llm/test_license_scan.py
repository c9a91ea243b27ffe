from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    table,
)
from vecferry.llm import queries
from vecferry.llm.license_scan import scan_licenses

# The copyright holders in these notices are fictitious.
BSD_2 = """ * Copyright (c) 2020 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice, this list of conditions and the following disclaimer.
"""
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example Inc. nor the names of its contributors may
 *    be used to endorse or promote products derived from this software.
"""
MIT_GRANT = """# Permission is hereby granted, free of charge, to any person
# obtaining a copy of this software, to deal in the Software without restriction.
"""
MIT_NOTICE = """The above copyright notice and this permission notice
shall be included in all copies."""
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU_NOTICE_TEMPLATE = """This program is free software; you can redistribute it and/or modify it under the
terms of the GNU {}General Public License as published by the Free Software Foundation; {}."""
OR_LATER_TEMPLATE = (
    "either version {} of the License, or (at your option) any later version"
)

EXPECTED_BY_NOTICE = {
    BSD_2: (["BSD-2-Clause"], "permissive"),
    BSD_2 + BSD_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    BSD_ENDORSEMENT_CLAUSE + BSD_2: (["BSD-2-Clause"], "permissive"),
    f"{MIT_GRANT}{MIT_NOTICE} {WARRANTY_DISCLAIMER}": (["MIT"], "permissive"),
    MIT_GRANT + WARRANTY_DISCLAIMER: (["MIT-0"], "permissive"),
    f"{MIT_GRANT}But only on Sundays. {MIT_NOTICE}": (["Unknown"], "unknown"),
    GNU_NOTICE_TEMPLATE.format("", OR_LATER_TEMPLATE.format(2)): (
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    GNU_NOTICE_TEMPLATE.format("Lesser ", OR_LATER_TEMPLATE.format(2.1)): (
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    GNU_NOTICE_TEMPLATE.format("Affero ", "version 3"): (["AGPL-3.0-only"], "copyleft"),
    "Released under GPLv3+.": (["GPL-3.0-or-later"], "copyleft"),
    "Distributed under the GPL.": (["GPL"], "copyleft"),
    "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "LICENCED UNDER THE APACHE LICENCE, VERSION 2.0": (["Apache-2.0"], "permissive"),
    "// SPDX-License-Identifier: MIT\n// SPDX-License-Identifier: GPL-2.0-only": (
        ["MIT", "GPL-2.0-only"],
        "copyleft",
    ),
    "SPDX-License-Identifier: MIT OR Apache-2.0": (["MIT OR Apache-2.0"], "permissive"),
    "License: BSD 3-Clause": (["BSD-3-Clause"], "permissive"),
    "Licensed under CC BY-NC 4.0. Licensed under CC BY-NC 4.0.": (
        ["CC-BY-NC-4.0"],
        "restricted",
    ),
    "Text is available under the Creative Commons Attribution-ShareAlike License.": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "Licensed under the Example Licence.": (["Unknown"], "unknown"),
    "Copyright 2021 Example. All rights reserved.": (
        ["All-Rights-Reserved"],
        "restricted",
    ),
    "This is not licensed under the MIT License.": ([], "none"),
    "Sie kam mit dem Zug. They compared the MIT License with the GPL.": ([], "none"),
}


def test_detects_standalone_and_embedded_notices(spark):
    texts = [
        *EXPECTED_BY_NOTICE,
        *(f"{prose(0)}.\n{notice}\n\n{prose(1)}" for notice in EXPECTED_BY_NOTICE),
    ]
    actual = collect_by_id(scan_licenses(make_documents_df(spark, texts)))
    assert [actual[i][1:3] for i in range(len(texts))] == list(
        EXPECTED_BY_NOTICE.values()
    ) * 2


def test_handles_edge_case_rows(spark):
    text_with_trailing_notice = "word. " * 50_000 + "Released under the MIT License."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, text_with_trailing_notice),
        (None, text_with_trailing_notice),
    ]
    actual = (
        scan_licenses(table(spark, rows))
        .selectExpr("doc_id IS NULL", "terms")
        .collect()
    )
    assert Counter(actual) == {
        (False, "none"): len(EDGE_CASE_TEXTS),
        (True, "permissive"): 2,
    }
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_accepts_custom_sentences_and_rules(spark):
    sentences = [("staff", "licensed to staff"), ("secret", "do not distribute")]
    docs = make_documents_df(
        spark, ["Licensed to staff. Do not distribute!", "Do not distribute."]
    )
    actual = collect_by_id(scan_licenses(docs, sentences, [("House", "staff secret")]))
    assert [(row.licenses, row.sentence_ids) for _, row in sorted(actual.items())] == [
        (["House"], ["staff", "secret"]),
        ([], ["secret"]),
    ]


def test_license_notices_end_to_end(spark, data_dir):
    license_by_phrase = {
        "All rights reserved": "All-Rights-Reserved",
        "Apache License, Version 2.0": "Apache-2.0",
        "GNU General Public License, version 3": "GPL-3.0-only",
        "MIT License": "MIT",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
    }
    actual = collect_by_id(queries.license_notices(spark, data_dir))
    for doc in spark.read.parquet(f"{data_dir}/documents.parquet").collect():
        expected = [
            license_id
            for phrase, license_id in license_by_phrase.items()
            if phrase in doc.text
        ]
        assert actual[doc.doc_id].licenses == ",".join(expected)
