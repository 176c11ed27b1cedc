"""Test digest-based license detection. All copyright holders are fictitious."""

import hashlib
import textwrap
from pathlib import Path

import pytest

from edgewalk.llm.license_texts import FULL_TEXTS, LONG_TEXT_DIGESTS, known_texts
from edgewalk.llm.licenses import build_catalogue, read_catalogue, scan_licenses
from tests.llm.conftest import sort_by_repr, generate_text

SYSTEM_LICENSES = Path("/usr/share/common-licenses")
MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]


def collect_license_results(corpus, catalogue=None):
    return sort_by_repr(scan_licenses(corpus, catalogue).drop("digest").collect())


def test_matching_ignores_formatting_and_spelling_variants_but_not_wording(docs):
    british_mit = MIT.replace("sublicense", "sub-licence")
    renumbered_bsd = BSD.replace("HOLDER ", "OWNER ").replace("\n2. ", "\n(b) ")
    cases = [
        ("MIT", f"MIT Licence\r\n\r\nCopyright (c) 2031 Example Ltd\r\n{british_mit}"),
        (
            "MIT",
            textwrap.indent(textwrap.fill(MIT.upper().replace('"', "”"), 27), " * "),
        ),
        ("BSD-3-Clause", f"© Example\nAll rights reserved.{renumbered_bsd}"),
        (
            "Apache-2.0",
            FULL_TEXTS["Apache-2.0"].replace("http", "https").replace(" and ", " & "),
        ),
        (None, MIT.replace("free of charge", "for a fee")),
        (None, MIT + "The Software shall be used for good."),
    ]
    expected = [(n, name, [name] if name else []) for n, (name, _) in enumerate(cases)]
    expected[2][2].append("LicenseRef-All-Rights-Reserved")
    assert (
        collect_license_results(docs(enumerate(text for _, text in cases))) == expected
    )


def test_embedded_license_requires_all_paragraphs_in_order(docs):
    commented_bsd = "".join(f"// {line}\n" for line in BSD.splitlines())
    paragraphs = [" ".join(paragraph.split()) for paragraph in MIT.split("\n\n")]
    cases = [
        (
            ["BSD-3-Clause"],
            f"// Copyright 2031 Example\n{commented_bsd}\n\nint main() {{}}",
        ),
        (["MIT"], "\n".join(["Before.", *paragraphs, "After."])),
        (["MIT"], "\n\n\n\n".join(["Before.", *paragraphs, *paragraphs])),
        ([], "\n\n".join(paragraphs[::-1])),
        (
            [],
            "\n\n".join(
                [paragraphs[0], "But not for commercial use.", *paragraphs[1:]]
            ),
        ),
    ]
    expected = [(n, None, names) for n, (names, _) in enumerate(cases)]
    assert (
        collect_license_results(docs(enumerate(text for _, text in cases))) == expected
    )


def test_detects_notices_in_edge_case_rows(docs):
    notices = "Released under the MIT license\n// SPDX-License-Identifier: MPL-2.0"
    wrapped_notice = "This software is distributed under the terms\nof the GNU General Public License v2."
    rows = [
        (1, f"{generate_text(200_000, 0)}\n{notices}"),
        (2, f"Intro.\n \n{wrapped_notice}\n\nEnd."),
        (3, "Not licensed under the MIT License."),
        *[(None, "Licensed under CC-BY-SA 4.0")] * 2,
        *[(None, "other"), (4, None), (5, ""), (6, "?!")],
    ]
    expected = [
        (1, None, ["MIT", "MPL-2.0"]),
        (2, None, ["GPL-2.0"]),
        *[(None, "CC-BY-SA-4.0", ["CC-BY-SA-4.0"])] * 2,
    ]
    expected += [(doc_id, None, []) for doc_id in (3, None, 4, 5, 6)]
    assert collect_license_results(
        docs(rows, "license digest unit lines")
    ) == sort_by_repr(expected)


def test_custom_catalogue_without_broadcast(docs, frame, sharded_plans):
    texts = [
        ("B", "Share it."),
        ("A", "share IT"),
        (None, "x"),
        ("C", None),
        ("D", "!"),
    ]
    catalogue = build_catalogue(frame(texts, "license STRING, text STRING"))
    result_df = scan_licenses(docs((n, "Share, it") for n in range(9)), catalogue).drop(
        "doc_id"
    )
    assert (
        result_df.collect()
        == [(hashlib.sha256(b"shareit").hexdigest(), "A", ["A", "B"])] * 9
    )


def test_reads_catalogue_from_files(spark, docs, tmp_path):
    (tmp_path / "Sharing-1.0.txt").write_text("Share it.\n\nKeep this note.\n")
    catalogue = read_catalogue(spark, str(tmp_path))
    corpus = docs([(1, "share it - keep this note")])
    assert collect_license_results(corpus, catalogue) == [
        (1, "Sharing-1.0", ["Sharing-1.0"])
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="this system keeps no licence files"
)
def test_identifies_long_licenses_by_digest(docs):
    corpus = docs(enumerate(path.read_text() for path in SYSTEM_LICENSES.iterdir()))
    detected_licenses = {
        row.whole_text_license for row in scan_licenses(corpus).collect()
    }
    assert detected_licenses >= set(LONG_TEXT_DIGESTS)


def test_each_known_text_maps_to_one_license(frame):
    known_texts_df = frame(list(known_texts()), "doc_id STRING, text STRING")
    assert (
        scan_licenses(known_texts_df)
        .filter("NOT doc_id <=> whole_text_license")
        .collect()
        == []
    )


def test_empty_input(docs):
    assert collect_license_results(docs([])) == []
