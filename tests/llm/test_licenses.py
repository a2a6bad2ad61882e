"""Tests for license detection: standard notices match, and passing mentions do not."""

import textwrap

import pytest

from tallyline.llm.__main__ import main
from tallyline.llm.license_catalog import PERMISSIVE, SENTENCE_PATTERNS, LicenseRule
from tallyline.llm.licenses import scan_licenses
from tallyline.llm.queries import license_findings
from tallyline.sinks.versioned_table import read_current_version
from tests.llm.corpus import generate_prose, make_texts_df

WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "to deal in the Software without restriction, subject to the following conditions:"
)
MIT_NOTICE = (
    "The above copyright notice and this permission notice shall be included in copies."
)
# The copyright holder is fictitious.
BSD = (
    "Copyright (c) 2020, Nobody Inc. All rights reserved. Redistribution and use in source and "
    "binary forms, with or without modification, are permitted provided that: 1. Redistributions "
    "of source code must retain the above copyright notice. 2. Redistributions in binary form must "
    "reproduce the above copyright notice."
)
NON_ENDORSEMENT_CLAUSE = (
    "3. No name may be used to endorse or promote products derived from this software without "
    "specific prior written permission."
)
GPL = (
    "You can redistribute it under the terms of the GNU General Public License as published by the "
    "Free Software Foundation, either version 2 of the License, or (at your option) any later "
    "version."
)


def as_comment(text: str) -> str:
    return textwrap.indent(textwrap.fill(text, 50), " * ")


NOTICES = [
    (
        as_comment(f"{MIT_GRANT} {MIT_NOTICE} {WARRANTY_DISCLAIMER}"),
        ["MIT"],
        "permissive",
    ),
    (f"{MIT_GRANT}\n\n{WARRANTY_DISCLAIMER}", ["MIT-0"], "permissive"),
    (f"{MIT_NOTICE} {MIT_GRANT}", [], "unknown"),
    (as_comment(f"{BSD} {WARRANTY_DISCLAIMER}"), ["BSD-2-Clause"], "permissive"),
    (
        as_comment(f"{BSD} {NON_ENDORSEMENT_CLAUSE} {WARRANTY_DISCLAIMER}"),
        ["BSD-3-Clause"],
        "permissive",
    ),
    (as_comment(GPL), ["GPL-2.0-or-later"], "copyleft"),
    (
        "Distributed under the GNU Lesser General Public Licence v2.1",
        ["LGPL-2.1-only"],
        "copyleft",
    ),
    ("Released under GPLv3 or later.", ["GPL-3.0-or-later"], "copyleft"),
    (
        "// SPDX-License-Identifier: AGPL-3.0-or-later",
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    (
        "# SPDX-License-Identifier: MIT OR Apache-2.0",
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License.",
        ["CC-BY-NC-SA-3.0"],
        "restricted",
    ),
    (
        "Under CC BY-SA 4.0.\nCode under the MIT license.",
        ["CC-BY-SA-4.0", "MIT"],
        "copyleft",
    ),
    ("© 2021 Nobody. All Rights Reserved", ["All-Rights-Reserved"], "restricted"),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("A driving licence is needed. The MIT License is popular.", [], "unknown"),
    (
        f"{generate_prose(1, 50_000)}\n" + "Released under the MIT License.\n" * 3000,
        ["MIT"],
        "permissive",
    ),
    ("Released under Apache 2.0.", ["Apache-2.0"], "permissive"),
    ("Released under MIT. Have fun.", ["MIT"], "permissive"),
    ("Distributed under the BSD 3-Clause.", ["BSD-3-Clause"], "permissive"),
    ("This file is available under MPL-2.0.", ["MPL-2.0"], "copyleft"),
    (
        "Code under the MIT License. Fonts under MPL 2.0.",
        ["MIT", "MPL-2.0"],
        "copyleft",
    ),
    ("This is not released under MIT.", [], "unknown"),
    ("They studied under MIT professors.", [], "none"),
    ("", [], "none"),
    (None, [], "none"),
]

# Minimal synthetic phrases that match each sentence pattern in the catalog.
SAMPLE_PHRASES = {
    "copyright": ["Copyright 2020", "© 2020"],
    "all_rights_reserved": ["All rights reserved"],
    "mit_name": ["Under MIT", "Subject to the terms of the MIT", "Governed by an MIT"],
    "mit_grant": [MIT_GRANT],
    "mit_notice": [MIT_NOTICE],
    "isc_name": ["Under the ISC licence", "SPDX-License-Identifier: ISC"],
    "isc_grant": [
        "Permission to use, copy, modify and distribute this software for any"
    ],
    "as_is": [WARRANTY_DISCLAIMER],
    "bsd_2_name": [
        "Under BSD 2-Clause",
        "Under a 2-clause BSD",
        "Under the Simplified BSD",
    ],
    "bsd_3_name": [
        "Under BSD 3-Clause",
        "Under a 3-clause BSD",
        "Under the New BSD",
        "Under the Modified BSD",
    ],
    "bsd_grant": [
        "Redistribution and use in source and binary forms with or without modification"
    ],
    "bsd_source": [
        "Redistributions of source code must retain the above copyright notice"
    ],
    "bsd_binary": [
        "Redistributions in binary form must reproduce the above copyright notice"
    ],
    "bsd_advertising": [
        "Advertising materials mentioning it show the following acknowledgement"
    ],
    "bsd_endorsement": [NON_ENDORSEMENT_CLAUSE],
    "zlib_grant": [
        "Permission is granted to anyone to use this software for any purpose"
    ],
    "zlib_origin": ["The origin of this software must not be misrepresented"],
    "zlib_altered": [
        "Altered source versions must be plainly marked and not misrepresented"
    ],
    "zlib_notice": [
        "This notice may not be removed or altered from any source distribution"
    ],
    "apache_2_name": ["Under Apache2", "Governed by Apache Software Version 2.0"],
    "apache_compliance": [
        "You may not use this file except in compliance with the License"
    ],
    "apache_copy": ["You may obtain a copy of the License at"],
    "boost_name": ["Under the Boost Software License"],
    "mpl_2_name": [
        "Under MPL2",
        "Subject to the MPL v. 2.0",
        "Under Mozilla Public License 2",
    ],
    "epl_name": ["Under the Eclipse Public License"],
    "agpl_3_name": ["Under AGPLv3"],
    "lgpl_3_name": ["Under LGPLv3"],
    "lgpl_2_name": ["Under LGPL 2.1"],
    "gpl_3_name": ["Under GPLv3"],
    "gpl_2_name": ["Under GPLv2"],
    "gpl_name": ["Under the GPL", "Under the General Public License"],
    "or_later": ["GPL or later", "License or any later"],
    "cc_by_nc_nd_name": ["Under CC BY-NC-ND"],
    "cc_by_nc_sa_name": ["Under CC BY-NC-SA"],
    "cc_by_nc_name": ["Under CC BY-NC"],
    "cc_by_nd_name": ["Under CC BY-ND"],
    "cc_by_sa_name": ["Under CC BY-SA"],
    "cc_by_name": ["Under CC BY", "Under Creative Commons Attribution"],
    "cc_version_4": ["CC BY 4.0", "CC Attribution 4.0"],
    "cc_version_3": ["CC BY 3.0", "CC Attribution 3.0"],
    "cc0_name": ["Under CC0", "Under Creative Commons Zero"],
    "unlicense_grant": [
        "Free and unencumbered software released into the public domain"
    ],
    "public_domain": ["It is in the public domain"],
}


def test_classifies_license_notices(spark):
    result = scan_licenses(
        make_texts_df(spark, [(n, case[0]) for n, case in enumerate(NOTICES)])
    )
    actual = [
        (row.licenses, row.category) for row in result.orderBy("doc_id").collect()
    ]
    assert actual == [case[1:] for case in NOTICES]


def test_prefilter_retains_all_catalog_sentences(spark):
    assert SAMPLE_PHRASES.keys() == SENTENCE_PATTERNS.keys()
    cases = [
        (name, f"Hello. {phrase.replace(' ', separator)}. Goodbye.")
        for name, phrases in SAMPLE_PHRASES.items()
        for phrase in phrases
        for separator in (" ", "_", "\n * ", "\u00a0")
    ]
    documents = make_texts_df(spark, [(n, text) for n, (_, text) in enumerate(cases)])
    filtered = scan_licenses(documents).orderBy("doc_id").collect()
    unfiltered = scan_licenses(documents, keywords="").orderBy("doc_id").collect()
    missed = [
        text
        for (name, text), row in zip(cases, filtered)
        if name not in row.sentence_ids
    ]
    assert missed == []
    assert [row.licenses for row in filtered] == [row.licenses for row in unfiltered]


def test_query_detects_sample_licenses_without_shuffle(spark, corpus, corpus_dir):
    phrases = {
        "under the MIT License": "MIT",
        "under the Apache License, Version 2.0": "Apache-2.0",
        "under the GNU General Public License, version 3": "GPL-3.0-only",
        "under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "All-Rights-Reserved",
    }
    result = license_findings(spark, corpus_dir)
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
    actual = {
        row.doc_id: set(filter(None, row.licenses.split(",")))
        for row in result.collect()
    }
    assert actual == {
        i: {n for p, n in phrases.items() if p in (text or "")} for i, text in corpus
    }


def test_rejects_rule_with_unknown_sentence_id(spark):
    with pytest.raises(ValueError, match="no_such"):
        scan_licenses(
            make_texts_df(spark, []), rules=[LicenseRule("X", PERMISSIVE, "no_such?")]
        )


def test_cli_writes_result_table(spark, unruly_dir, tmp_path):
    main(["licenses", unruly_dir, str(tmp_path)])
    assert read_current_version(spark, str(tmp_path)).count() == 7
