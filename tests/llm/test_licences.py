import random
import textwrap
from importlib.resources import files
from itertools import combinations

from stallbook.llm import queries
from stallbook.llm.known_licences import ALL_RIGHTS_RESERVED, get_licence_texts
from stallbook.llm.licences import scan_licences
from tests.llm.corpora import documents, generate_prose
from tests.support import to_multiset, make_df, collect_tuples, read_table_rows

LICENCE_TEXTS = {licence: variants[0] for licence, _, variants in get_licence_texts()}


def collect_findings(spark, texts, catalogue=None):
    result_df = scan_licences(documents(spark, texts), catalogue).orderBy("doc_id")
    return collect_tuples(result_df, "licences", "terms", "is_licence_text")


def rewrap(text, width):
    return "\n\n".join(
        textwrap.fill(paragraph, width) for paragraph in text.split("\n\n")
    )


def test_matches_licence_variants_but_not_different_wording(spark):
    mit = LICENCE_TEXTS["MIT"]
    bsd = LICENCE_TEXTS["BSD-3-Clause"]
    header = textwrap.indent(
        f"Copyright 2021 Ann\n\n{LICENCE_TEXTS['Apache-2.0']}", "# ", lambda _: True
    )
    bulleted = bsd.replace("1.", "*").replace("2.", "(b)").replace("3.", "iii)")
    no_match = ([], None, False)
    # The copyright holders are fictional.
    cases = {
        f"MIT License\n\nCopyright (c) 2020 Ann Example\n\n{mit}": (
            ["MIT"],
            "permissive",
            True,
        ),
        rewrap(mit, 31).upper().replace("\n", "\r\n"): (["MIT"], "permissive", True),
        mit.replace("sublicense", "sub-licence").replace('"', "”"): (
            ["MIT"],
            "permissive",
            True,
        ),
        f"© 1999 Bo\nAll rights reserved.\n{bulleted.replace('HOLDER', 'OWNER')}": (
            ["BSD-3-Clause"],
            "permissive",
            True,
        ),
        f"{header}\n\nimport os\n": (["Apache-2.0"], "permissive", False),
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;": (
            ["GPL-2.0"],
            "copyleft",
            False,
        ),
        f"Released under the MIT licence\n{generate_prose(1)}\nLicensed under CC BY-NC 4.0.": (
            ["CC-BY-NC-4.0", "MIT"],
            "non-commercial",
            False,
        ),
        "It was never released under the MIT License.": no_match,
        mit.split("\n\n")[0].replace("free of charge", "for a fee"): no_match,
        "Copyright 2020 Ann\n": no_match,
        "": no_match,
        None: no_match,
    }
    assert collect_findings(spark, cases) == list(cases.values())


def test_long_licences_match_full_text_but_not_shared_paragraphs(spark):
    copyleft = [
        "GFDL-1.2",
        "GFDL-1.3",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-2.0",
    ]
    terms = {
        "Apache-2.0": "permissive",
        "CC-BY-3.0": "permissive",
        "CC0-1.0": "public-domain",
    }
    terms |= dict.fromkeys(copyleft, "copyleft")
    licence_dir = files("stallbook.llm") / "licence_texts"
    texts = {
        name: (licence_dir / f"{name}.txt").read_text(encoding="utf-8")
        for name in terms
    }
    cases = {text: ([name], terms[name], True) for name, text in texts.items()}
    cases[texts["Apache-2.0"].split("APPENDIX")[0].upper()] = (
        ["Apache-2.0"],
        "permissive",
        True,
    )
    shared_paragraph = next(
        part for part in texts["GPL-3.0"].split("\n\n") if "in the hope" in part
    )
    cases[shared_paragraph] = ([], None, False)
    assert collect_findings(spark, cases) == list(cases.values())


def test_modified_licences_have_no_terms_and_embedded_licences_match_fully(spark):
    mit = LICENCE_TEXTS["MIT"]
    bsd = LICENCE_TEXTS["BSD-3-Clause"]
    lgpl = (files("stallbook.llm") / "licence_texts" / "LGPL-3.0.txt").read_text(
        encoding="utf-8"
    )
    # The restrictions and the copyright holder are fictional.
    warranty = mit.split("\n\n")[-1]
    copyright_notice = "Copyright (c) 2020 Acme. All rights reserved."
    cases = {
        f"This software is proprietary. You may not copy it.\n\n{warranty}": (
            [],
            None,
            ["MIT"],
        ),
        mit.replace("free of charge", "for a fee"): ([], None, ["MIT"]),
        mit.replace("without restriction", "for non-commercial purposes only"): (
            [],
            None,
            ["MIT"],
        ),
        "\n\n".join(reversed(mit.split("\n\n"))): ([], None, ["MIT"]),
        f"{mit} Not for sale.": ([], None, ["MIT"]),
        f"Our terms\n{lgpl}": (["LGPL-3.0"], "copyleft", []),
        f"Our terms\n{lgpl.replace('may convey', 'may not convey')}": (
            [],
            None,
            ["LGPL-3.0"],
        ),
        f"Intro\n{rewrap(bsd, 18)}\n{mit}\nEnd": (
            ["BSD-3-Clause", "MIT"],
            "permissive",
            [],
        ),
        f"{copyright_notice}\n\n{bsd}\n\n{generate_prose(2)}": (
            ["BSD-3-Clause"],
            "permissive",
            [],
        ),
        f"{generate_prose(3)}\n{copyright_notice}": (
            [ALL_RIGHTS_RESERVED],
            "reserved",
            [],
        ),
    }
    result_df = scan_licences(documents(spark, cases)).orderBy("doc_id")
    assert collect_tuples(result_df, "licences", "terms", "parts") == list(
        cases.values()
    )


def test_multiline_detection_matches_brute_force(spark):
    rng = random.Random(6)

    def generate_lines(count):
        return "\n".join(rng.choices(["abab", "ABAB ab", "a, b", "éé", ""], k=count))

    def normalize(text):
        return "".join(filter(str.isalpha, text.lower()))

    def get_line_spans(text):
        lines = text.split("\n")
        return {
            normalize("".join(lines[start:end]))
            for start, end in combinations(range(len(lines) + 1), 2)
        }

    licences = {
        normalize(text): text
        for text in map(generate_lines, [5] * 40)
        if len(normalize(text)) >= 12
    }
    texts = [f"start\n{generate_lines(12)}" for _ in range(200)]
    rows = [(name, "permissive", text) for name, text in licences.items()]
    findings = collect_findings(
        spark, texts, make_df(spark, "licence string, terms string, text string", rows)
    )
    assert [names for names, *_ in findings] == [
        sorted(get_line_spans(text) & licences.keys()) for text in texts
    ]


def test_custom_catalogue_handles_nulls_and_ties(spark):
    rows = [
        ("B", "internal", "Ours only."),
        ("A", "internal", "ours, only"),
        ("C", None, None),
    ]
    catalogue = make_df(
        spark, "licence string, terms string, text string", [*rows, (None, "", "x")]
    )
    assert collect_findings(spark, ["OURS ONLY!", "", "x"], catalogue) == [
        (["A"], "internal", True),
        ([], None, False),
        ([], None, False),
    ]


def test_query_detects_all_licence_notices(spark, medium_tables):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (
            row.doc_id,
            " AND ".join(notices[n] for n in notices if n in row.text.split("\n"))
            or None,
        )
        for row in read_table_rows(medium_tables, "documents")
    ]
    result_df = queries.licence_findings(spark, medium_tables)
    assert to_multiset(result_df, "doc_id", "licences") == to_multiset(expected)
