"""Tests for license matching and inheritance, using synthetic repositories and fictional authors."""

from __future__ import annotations

import math
import textwrap

import pytest

from starloom.llm.license_templates import TEMPLATES
from starloom.llm.licenses import PROPRIETARY_LICENSE, UNKNOWN_LICENSE, scan_licenses
from starloom.operators.frames import create_local_dataframe
from tests.builders import collect_sorted
from tests.llm.corpus import generate_text, with_clashing_columns

MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def files(spark, rows):
    return create_local_dataframe(spark, rows, "path string, text string")


def test_detects_every_template_in_wrapped_header_comment(spark):
    rows = []
    for name, variants in TEMPLATES.items():
        for variant in variants:
            comment = textwrap.indent(textwrap.fill(variant, 76), "# ")
            header = f"# Copyright (c) 2020 Jo Doe. All rights reserved.\n#\n{comment}"
            rows.append((f"{name}/main.py", f"{header}\n\n{generate_text(0, 200)}"))
    actual = collect_sorted(
        scan_licenses(files(spark, rows)), "path", "license", "origin"
    )
    assert actual == sorted(
        (path, path.partition("/")[0], "header") for path, _ in rows
    )


def test_detects_notices_anywhere_and_ignores_incidental_mentions(spark):
    expected = {
        "// SPDX-License-Identifier: Apache-2.0\nint main() {}": "Apache-2.0",
        f"{generate_text(1, 40_000)}\nLicensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        f"{generate_text(2, 50)}. This work is under the GNU General Public Licence, v2. Bye.": "GPL-2.0",
        "© 2021 Acme. All rights reserved.": PROPRIETARY_LICENSE,
        "She lost her driving license on the way to MIT last winter.": None,
        "License": None,
        generate_text(3, 100): None,
    }
    result = scan_licenses(
        files(spark, [(f"{i}.txt", text) for i, text in enumerate(expected)])
    )
    assert [name for _, name in collect_sorted(result, "path", "license")] == list(
        expected.values()
    )


def test_cosine_similarity_uses_tf_idf_weights(spark):
    templates = {"A": ["alpha license"], "B": ["beta license"]}
    row = scan_licenses(
        files(spark, [("x", "alpha alpha license new")]), templates, 0.1
    ).first()
    rare_idf, common_idf, unseen_idf = (
        math.log(3 / (doc_freq + 0.5)) for doc_freq in (1, 2, 0)
    )
    alpha_weight = (1 + math.log(2)) * rare_idf
    norm_product = math.hypot(alpha_weight, common_idf, unseen_idf) * math.hypot(
        rare_idf, common_idf
    )
    assert (row.license, row.cosine) == (
        "A",
        pytest.approx((alpha_weight * rare_idf + common_idf**2) / norm_product),
    )


def test_file_inherits_license_from_nearest_ancestor_directory(shuffling_spark):
    tree = {
        "app/LICENSE": (MIT, "MIT", "license_file", "app/LICENSE"),
        "app/a/b/c.py": ("", "MIT", "inherited", "app/LICENSE"),
        "app/a/own.py": (APACHE, "Apache-2.0", "header", "app/a/own.py"),
        "app/a/license.py": ("", "MIT", "inherited", "app/LICENSE"),
        "app/lib/COPYING.md": (
            APACHE,
            "Apache-2.0",
            "license_file",
            "app/lib/COPYING.md",
        ),
        "./app//lib/x/y.py": ("", "Apache-2.0", "inherited", "app/lib/COPYING.md"),
        "app/library/y.py": ("", "MIT", "inherited", "app/LICENSE"),
        "app/new/licence": (
            "Ask us first.",
            UNKNOWN_LICENSE,
            "license_file",
            "app/new/licence",
        ),
        "app/new/z.py": ("", UNKNOWN_LICENSE, "inherited", "app/new/licence"),
        "apple/z.py": ("", None, None, None),
    }
    result = scan_licenses(
        files(shuffling_spark, [(path, row[0]) for path, row in tree.items()])
    )
    assert collect_sorted(
        result, "path", "license", "origin", "license_path"
    ) == sorted((path, *row[1:]) for path, row in tree.items())


def test_edge_case_rows_are_preserved(spark):
    rows = [
        ("LICENSE-b", MIT),
        ("LICENSE-a", MIT),
        ("a/x", None),
        ("a/x", None),
        ("", ""),
    ]
    rows += [(None, APACHE), (None, None)]
    result = scan_licenses(with_clashing_columns(files(spark, rows)))
    assert collect_sorted(result, "path", "license", "license_path", "file") == [
        (None, None, None, "theirs"),
        (None, "Apache-2.0", None, "theirs"),
        ("", "MIT", "LICENSE-a", "theirs"),
        ("LICENSE-a", "MIT", "LICENSE-a", "theirs"),
        ("LICENSE-b", "MIT", "LICENSE-b", "theirs"),
        ("a/x", "MIT", "LICENSE-a", "theirs"),
        ("a/x", "MIT", "LICENSE-a", "theirs"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(files(spark, [])).collect() == []
