import math
import textwrap

import pytest

from coppice.llm.license_templates import TEMPLATES
from coppice.llm.licenses import scan_licenses
from tests.llm.helpers import (
    assert_no_python_udfs,
    generate_text,
    table,
    with_conflicting_columns,
)

FILES_SCHEMA = "doc_id long, repository string, path string, text string"

# The copyright holders are fictitious.
MIT = f"MIT License\n\nCopyright (c) 2020 Made Up Ltd\n\n{TEMPLATES['MIT'][0]}"
BSD_LICENSE_TEXT = f"Copyright (c) 2020, Made Up Ltd\nAll rights reserved.\n\n{TEMPLATES['BSD-3-Clause'][0]}"
GPL_LICENSE_TEXT = (
    f"GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991\n\n{generate_text(2000, 1)}"
)


def run_license_scan(spark, files, **options):
    files_df = table(
        spark, [(doc_id, *file) for doc_id, file in enumerate(files)], FILES_SCHEMA
    )
    return scan_licenses(files_df, **options).orderBy("doc_id").collect()


def test_detects_license_headers_and_notices_anywhere_in_text(spark):
    cases = [
        (
            "Apache-2.0",
            f"# Copyright 2020 Made Up Ltd\n#\n{textwrap.indent(TEMPLATES['Apache-2.0'][0], '# ')}\nx = 1",
        ),
        (
            "BSD-3-Clause",
            f"/*\n{textwrap.indent(BSD_LICENSE_TEXT, ' * ')}\n */\nint main() {{}}",
        ),
        ("BSD-2-Clause", textwrap.indent(TEMPLATES["BSD-2-Clause"][0], "// ")),
        ("MPL-2.0", "// SPDX-License-Identifier: MPL-2.0\nlet x;"),
        ("MIT", f"{generate_text(100_000, 1)}\nReleased under the MIT Licence."),
        (
            "CC-BY-NC-4.0",
            f"{generate_text(40, 2)} Licensed under CC BY-NC 4.0. {generate_text(40, 3)}",
        ),
        (
            "GPL-3.0",
            f"{generate_text(40, 4)}\nThis work is licensed under the GNU General Public License, version 3.\nw1",
        ),
        ("LicenseRef-Proprietary", "Copyright 2020 Made Up Ltd. All rights reserved."),
        (None, "She lost her driving license under the bridge."),
        (None, "// SPDX-License-Identifier: Made-Up-Terms-7.3"),
        (None, "# a comment about rights\n" * 20_000),
    ]
    actual = run_license_scan(
        spark, [("repo", f"file{i}", text) for i, (_, text) in enumerate(cases)]
    )
    assert [row.license for row in actual] == [license_id for license_id, _ in cases]
    assert {row.origin for row in actual} == {"header", "none"}


def test_every_template_matches_its_own_license(spark):
    cases = [
        (license_id, text) for license_id, texts in TEMPLATES.items() for text in texts
    ]
    actual = run_license_scan(
        spark, [(str(i), "LICENSE", text) for i, (_, text) in enumerate(cases)]
    )
    assert [(row.license, row.cosine) for row in actual] == [
        (license_id, 1.0) for license_id, _ in cases
    ]


def test_cosine_similarity_matches_manual_calculation_and_ties_break_by_name(spark):
    templates = {"B": ["license blue"], "A": ["license red"]}
    files = [("r", "a", "license red red other"), ("r", "b", "license red blue")]
    close_match, tied_match = run_license_scan(
        spark, files, templates=templates, min_cosine=0.5
    )
    idf = 1 + math.log(3 / 2)
    sublinear_tf = 1 + math.log(2)
    expected_cosine = (
        (1 + sublinear_tf * idf**2)
        / math.hypot(1, sublinear_tf * idf, idf)
        / math.hypot(1, idf)
    )
    assert (close_match.license, close_match.cosine, tied_match.license) == (
        "A",
        pytest.approx(expected_cosine),
        "A",
    )


def test_files_inherit_license_from_nearest_ancestor_in_same_repository(
    spark, as_on_a_cluster
):
    cases = [
        (("one", "LICENSE.md", MIT), ("MIT", "license_file", "LICENSE.md")),
        (("one", "main.c", "int x;"), ("MIT", "inherited", "LICENSE.md")),
        (
            ("one", "vendor/COPYING", GPL_LICENSE_TEXT),
            ("GPL-2.0", "license_file", "vendor/COPYING"),
        ),
        (
            ("one", "./vendor//a/b/c.c", None),
            ("GPL-2.0", "inherited", "vendor/COPYING"),
        ),
        (
            ("one", "vendor/a/LICENSE", "see above"),
            ("GPL-2.0", "inherited", "vendor/COPYING"),
        ),
        (("one", "vendored/d.c", ""), ("MIT", "inherited", "LICENSE.md")),
        (
            ("one", "src/license.c", f"/* {BSD_LICENSE_TEXT} */"),
            ("BSD-3-Clause", "header", "src/license.c"),
        ),
        (("one", "src/other.c", ""), ("MIT", "inherited", "LICENSE.md")),
        (("two", "vendor/e.c", ""), (None, "none", None)),
        (("one", None, ""), (None, "none", None)),
        (("one", None, BSD_LICENSE_TEXT), ("BSD-3-Clause", "header", None)),
        (
            (None, "LICENSE-BSD", BSD_LICENSE_TEXT),
            ("BSD-3-Clause", "license_file", "LICENSE-BSD"),
        ),
        ((None, "", ""), ("BSD-3-Clause", "inherited", "LICENSE-BSD")),
    ]
    actual = run_license_scan(spark, [file for file, _ in cases])
    assert [(row.license, row.origin, row.found_in) for row in actual] == [
        expected for _, expected in cases
    ]


def test_handles_large_directory_with_duplicate_rows_and_conflicting_columns(
    spark, as_on_a_cluster
):
    rows = 2 * [(None, "r", "LICENSE", MIT)] + [
        (doc_id, "r", f"a/{doc_id}", "") for doc_id in range(3000)
    ]
    files_df = with_conflicting_columns(
        table(spark, rows, FILES_SCHEMA),
        "license",
        "directory",
        "file",
        "passage",
        "own",
    )
    counts_df = scan_licenses(files_df).groupBy("license", "origin").count()
    assert sorted(map(tuple, counts_df.collect())) == [
        ("MIT", "inherited", 3000),
        ("MIT", "license_file", 2),
    ]


def test_handles_empty_input_uses_no_python_udfs_and_rejects_unmatchable_templates(
    spark,
):
    assert run_license_scan(spark, []) == []
    files_df = table(spark, [(1, "r", "LICENSE", MIT)], FILES_SCHEMA)
    assert_no_python_udfs(spark, lambda: scan_licenses(files_df).collect())
    with pytest.raises(ValueError):
        scan_licenses(files_df, {"A": ["do what you like"]})
