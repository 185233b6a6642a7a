"""Tests for licence detection on wording that is not in the classifier's training data."""

import re
import textwrap
from itertools import pairwise

import numpy as np
import pytest

from heliofeed.llm.licences import STOP_WORDS, scan_licences, train_licence_model
from heliofeed.llm.queries import document_licences
from heliofeed.llm.tables import read_corpus_table
from tests.llm.corpus import documents, get_physical_plan, generate_text

# Synthetic statements, mapped to the licence family that each declares.
LICENCE_STATEMENTS = {
    "Our code is released under the MIT license, so enjoy it.": "MIT",
    "(c) Example. Licensed under the Apache License, Version 2.0 (the License)": "Apache",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "The library is distributed under the terms of the GNU Lesser General Public License.": "LGPL",
    "Photos are available under CC BY-SA 4.0 unless noted.": "CC-BY-SA",
    "Text licensed under CC BY 4.0": "CC-BY",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "(c) Example Press. ALL RIGHTS RESERVED.": "proprietary",
    "// SPDX-License-Identifier: MPL-2.0": "MPL",
    "# SPDX-License-Identifier: AGPL-3.0-only": "AGPL",
    "# SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL",
    "# SPDX-License-Identifier: ISC": "ISC",
    "# SPDX-License-Identifier: CC-BY-NC-4.0": "CC-BY-NC",
    "She studied at MIT and holds a pilot's license.": None,
    "Wir kommen mit dem Zug und bleiben mit Freunden.": None,
    "All tables were reserved, and the rights were sold.": None,
    "An Apache helicopter landed in public view.": None,
}

# Licences that are absent from the training data, even as negative examples.
UNKNOWN_LICENCES = (
    "Eclipse Public License 2.0",
    "Educational Community License, Version 2.0",
    "European Union Public License, version 2",
    "Artistic License 2.0",
    "Microsoft Public License",
    "Zope Public License 2.0",
    "Open Database License",
    "zlib License",
    "Nethack General Public License, version 3",
    "Elastic License 2.0",
)
NEGATED_STATEMENTS = (
    "This file is not licensed under the MIT License.",
    "The data are no longer available under CC BY 4.0.",
    "It was never released under the GNU GPL.",
)

LICENCE_NOTICES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    'software and associated documentation files (the "Software"), to deal in the Software without '
    "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
    "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
    "Software is furnished to do so, subject to the following conditions:",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met:",
    "GPL": "This program is free software: you can redistribute it and/or modify it under the "
    "terms of the GNU General Public License as published by the Free Software Foundation, either "
    "version 3 of the License, or (at your option) any later version.",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_licence_model(spark)


def test_confirms_licence_statements_without_false_positives(spark, model):
    rows = [
        (n, f"{generate_text(20, n)}\n{text}")
        for n, text in enumerate(LICENCE_STATEMENTS)
    ]
    findings_df = scan_licences(documents(spark, rows), model)
    assert "Python" not in get_physical_plan(
        findings_df
    ) and "Arrow" not in get_physical_plan(findings_df)
    confirmed = findings_df.filter("confirmed").collect()
    expected = {
        n: family for n, family in enumerate(LICENCE_STATEMENTS.values()) if family
    }
    assert {row.doc_id: row.family for row in confirmed} == expected
    assert all(row.paragraph == 1 and 0.5 < row.probability <= 1 for row in confirmed)


def test_ignores_unknown_and_negated_licences_without_missing_valid_ones(spark, model):
    two_licence_text = "Code is released under the MIT License. Images are licensed under CC BY-NC 4.0."
    texts = [
        two_licence_text,
        f"{NEGATED_STATEMENTS[0]} It is available under the ISC License.",
        *NEGATED_STATEMENTS,
    ]
    texts += [
        f"{verb} under the {name}."
        for name in UNKNOWN_LICENCES
        for verb in ("Licensed", "Released")
    ]
    texts += ["SPDX-License-Identifier: EPL-2.0"]
    findings = scan_licences(documents(spark, list(enumerate(texts))), model).collect()
    confirmed = sorted((row.doc_id, row.family) for row in findings if row.confirmed)
    assert confirmed == [(0, "CC-BY-NC"), (0, "MIT"), (1, "ISC")]
    assert sum(row.doc_id > 1 for row in findings) <= len(texts) // 4


def test_scan_matches_reference_scorer(spark, model):
    texts = [
        text.replace(". ", " ")
        for text in (
            *LICENCE_STATEMENTS,
            *LICENCE_NOTICES.values(),
            *UNKNOWN_LICENCES,
            *NEGATED_STATEMENTS,
        )
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        words = [
            word
            for word in re.findall(r"[^\W_]+", text.lower())
            if word not in STOP_WORDS
        ]
        ngrams = {*words, *map(" ".join, pairwise(words))}
        feature_ids = {i for i, ngram in enumerate(model.vocabulary) if ngram in ngrams}
        exp_logits = np.exp(
            model.biases + model.weights[sorted(feature_ids)].sum(axis=0)
        )
        confirmed = any(
            feature_ids >= set(template["names"])
            and np.isin(template["grams"], list(feature_ids)).mean() >= 0.7
            for template in model.templates[exp_logits.argmax()]
        )
        if exp_logits.argmax():
            probability = pytest.approx(exp_logits.max() / exp_logits.sum(), abs=1e-3)
            expected.append(
                (doc_id, model.families[exp_logits.argmax()], probability, confirmed)
            )
    findings_df = scan_licences(documents(spark, list(enumerate(texts))), model)
    assert (
        sorted(
            findings_df.select("doc_id", "family", "probability", "confirmed").collect()
        )
        == expected
    )


def test_handles_edge_case_rows_and_statement_at_end_of_long_paragraph(spark, model):
    notice = "All rights reserved."
    rows = [
        (1, None, "x"),
        (2, "", "x"),
        (None, notice, "x"),
        (3, notice, "x"),
        (3, notice, None),
    ]
    rows += [
        (
            4,
            f"{generate_text(200_000, 0)}. {notice}\nReleased under the MIT License",
            "x",
        )
    ]
    findings_df = scan_licences(documents(spark, rows, family="string"), model).filter(
        "confirmed"
    )
    assert sorted(
        findings_df.select("doc_id", "paragraph", "family").collect(), key=str
    ) == [
        (3, 0, "proprietary"),
        (4, 0, "proprietary"),
        (4, 1, "MIT"),
        (None, 0, "proprietary"),
    ]
    assert scan_licences(documents(spark, []), model).collect() == []


def test_detects_wrapped_notices_once_at_any_line_width(spark, tmp_path):
    rows, expected = [], {}
    for family, notice in LICENCE_NOTICES.items():
        for width, prefix, newline in [
            (80, "", "\n"),
            (72, " * ", "\r\n"),
            (20, "# ", "\n"),
        ]:
            # The copyright holder is fictitious.
            lines = [
                "Copyright (c) Example",
                "All rights reserved.",
                *textwrap.wrap(notice, width),
            ]
            expected[len(rows)] = family, [(1, "proprietary"), (2, family)]
            rows.append((len(rows), newline.join(prefix + line for line in lines)))
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert {
        row.doc_id: (
            row.licence,
            [(finding.paragraph, finding.family) for finding in row.findings],
        )
        for row in document_licences(spark, str(tmp_path)).collect()
    } == expected


def test_joining_lines_adds_no_false_negatives_or_false_positives(spark, model):
    rows = [(1, "Released under the MIT License\nLicensed under CC BY-NC 4.0")]
    rows += [
        (2, textwrap.fill(text, 20))
        for text, family in LICENCE_STATEMENTS.items()
        if not family
    ]
    findings_df = scan_licences(documents(spark, rows), model).filter("confirmed")
    actual = findings_df.select("doc_id", "paragraph", "family").collect()
    assert sorted(actual) == [(1, 0, "MIT"), (1, 1, "CC-BY-NC")]


def test_custom_templates_define_custom_families(spark):
    custom_model = train_licence_model(
        spark, [("house", "Shared under the house rules"), ("gift", "Given away")]
    )
    docs_df = documents(spark, [(1, "It is shared under the House Rules.")])
    (row,) = scan_licences(docs_df, custom_model).collect()
    assert (row.family, row.similarity, row.confirmed) == ("house", 1.0, True)


def test_sample_documents_have_licence_if_and_only_if_declared(spark, sample_dir):
    has_statement_expr = (
        "text RLIKE 'icensed under|eleased under|All rights reserved' AS is_spelt"
    )
    docs_df = read_corpus_table(spark, sample_dir, "documents").selectExpr(
        "doc_id", has_statement_expr
    )
    predictions = document_licences(spark, sample_dir).join(docs_df, "doc_id").collect()
    assert len(predictions) == docs_df.count()
    assert all(row.is_spelt == (row.licence != "unknown") for row in predictions)
