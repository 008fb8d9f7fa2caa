"""Tests for licence lookup by canonical digest. The copyright holders in these texts are fictional."""

import hashlib
import textwrap

import pytest

from fareband.llm.licence_texts import LICENCE_TEMPLATES, full_texts
from fareband.llm.licences import known_licences, scan_licences
from fareband.sources.tables import create_dataframe
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_docs_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import rows_of

MIT = LICENCE_TEMPLATES["MIT"]
BSD = LICENCE_TEMPLATES["BSD-3-Clause"]


def scan(spark, texts: list[str], *columns: str) -> list[tuple]:
    scanned_df = scan_licences(
        make_docs_df(spark, enumerate(texts)), known_licences(spark)
    )
    return [row[1:] for row in rows_of(scanned_df.select("doc_id", *columns))]


def test_whole_documents_match_only_when_canonically_equivalent(spark):
    cases = {
        **{text: licence for licence, text in LICENCE_TEMPLATES.items()},
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2031 A. Nobody\r\n\r\n{MIT.upper()}": "MIT",
        textwrap.indent(
            textwrap.fill(f"{MIT}", 40, break_long_words=False), " * "
        ): "MIT",
        MIT.replace("sublicense", "sub-licence")
        .replace(" and this", " & this")
        .replace('"', "”"): "MIT",
        MIT.replace("above copyright", "above\ncopyright"): "MIT",
        f"# © Nobody Ltd.\nAll rights reserved.\n\n{BSD.replace('HOLDER', 'OWNER')}": "BSD-3-Clause",
        MIT.replace("free of charge", "for a fee"): None,
        f"{MIT} Except on Sundays.": None,
        MIT[:-30]: None,
    }
    assert scan(spark, list(cases), "licence") == [
        (licence,) for licence in cases.values()
    ]


def test_identifies_long_licences_by_full_text(spark):
    texts = full_texts()
    names = [
        "Apache-2.0",
        "CC-BY-4.0",
        "CC-BY-SA-4.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-3.0",
        "MPL-2.0",
    ]
    # The modified licence texts are synthetic test data.
    cases = {
        **{texts[name]: name for name in names},
        texts["Apache-2.0"].partition("APPENDIX:")[0]: "Apache-2.0",
        texts["Apache-2.0"].replace(
            "[yyyy] [name of copyright owner]", "2031 A. Nobody"
        ): "Apache-2.0",
        texts["GPL-3.0"].replace("https:", "http:").upper(): "GPL-3.0",
        texts["MPL-2.0"].replace("royalty-free", "paid"): None,
    }
    assert scan(spark, list(cases), "licence") == [
        (licence,) for licence in cases.values()
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_detects_notices_in_lines_and_paragraphs(spark, rng):
    texts = [
        f"{random_text(rng, 100_000)}\nRELEASED under the MIT licence!\n// SPDX-License-Identifier: Apache-2.0",
        f"A tool.\n\n\n{LICENCE_TEMPLATES['GPL-3.0-or-later']}\n \nUsage",
        "Text\nCopyright 2031 Nobody. All rights reserved.",
        "It was never released under the MIT License.",
    ]
    assert scan(
        spark, texts, "licence", "licences", "notices.unit", "notices.number"
    ) == [
        (None, ["Apache-2.0", "MIT"], ["line", "line"], [1, 2]),
        (None, ["GPL-3.0-or-later"], ["paragraph"], [1]),
        (None, ["LicenseRef-All-Rights-Reserved"], ["line"], [1]),
        (None, [], [], []),
    ]


def test_handles_edge_case_rows_custom_catalogue_and_conflicting_columns(spark):
    entries = [
        ("B", "Do as you like."),
        ("A", "do as\nyou like"),
        (None, "other"),
        ("C", None),
        ("D", "..."),
    ]
    catalogue_df = with_conflicting_columns(
        create_dataframe(spark, entries, "licence string, text string"), "name"
    )
    docs_df = make_docs_df(
        spark, [*enumerate(BLANK_TEXTS), *[(None, "DO AS YOU LIKE")] * 2]
    )
    scanned_df = scan_licences(
        with_conflicting_columns(docs_df, "licence", "digest", "lines"), catalogue_df
    )
    assert rows_of(
        scanned_df.select("doc_id", "canonical_sha256", "licence", "licences")
    ) == [
        *[(None, hashlib.sha256(b"doasyoulike").hexdigest(), "A", ["A"])] * 2,
        *((doc_id, hashlib.sha256().hexdigest(), None, []) for doc_id in range(3)),
    ]


def test_empty_tables(spark):
    docs_df = make_docs_df(spark, [(1, MIT)])
    catalogue_df = known_licences(spark)
    assert rows_of(
        scan_licences(docs_df, catalogue_df.limit(0)).select("licences")
    ) == [([],)]
    assert scan_licences(docs_df.limit(0), catalogue_df).isEmpty()
