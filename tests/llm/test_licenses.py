import numpy as np
import pyarrow as pa
import pytest

from lakestar.llm.license_templates import LICENSES
from lakestar.llm.licenses import UNKNOWN, fit_license_model, scan_licenses
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# None of these phrasings appears in the model's training data.
UNSEEN_NOTICES = [
    "The code is licensed under the terms of {}.",
    "Our data is released under {}, see below.",
]
WRAPPED_HEADER = """# This program is free software: you can redistribute it and/or modify\r
# it under the terms of the GNU Lesser General Public License as published by\r
# the Free Software Foundation, either version 3 of the License, or\r
# (at your option) any later version.\r
"""


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_text(n) + ("\nAll rights reserved." if n % 5 == 0 else "")
        for n in range(600)
    ]
    return fit_license_model(create_documents_df(spark, enumerate(texts)))


def detect_licenses(model, *texts):
    findings_per_text = model.findings(pa.array(texts, pa.string())).to_pylist()
    return [
        [(finding["family"], finding["license"]) for finding in findings]
        for findings in findings_per_text
    ]


def test_accuracy_on_unseen_notices(model):
    cases = [
        (notice.format(name), entry)
        for entry in LICENSES
        for name in entry.names
        for notice in UNSEEN_NOTICES
    ]
    detected = detect_licenses(
        model,
        *(
            f"{generate_text(n, 40)}.\n{text}\n{generate_text(-n, 40)}"
            for n, (text, _) in enumerate(cases, 1000)
        ),
    )
    is_correct = [
        findings == [(entry.family, entry.identifier)]
        for findings, (_, entry) in zip(detected, cases, strict=True)
    ]
    assert np.mean(is_correct) > 0.9
    for findings, (_, entry) in zip(detected, cases, strict=True):
        assert {family for family, _ in findings} <= {entry.family, UNKNOWN}


def test_wrapped_header_is_treated_as_one_paragraph(model):
    assert detect_licenses(model, WRAPPED_HEADER) == [[("LGPL", "LGPL-3.0")]]


def test_unsupported_licenses_are_unknown_and_plain_text_has_no_findings(model):
    unsupported_notices = [
        "Licensed under the Boost Software License.",
        "This work is licensed under the Open Font License 1.1.",
    ]
    plain_texts = [
        "The general opinion is that the public will like version 3.",
        "We left under a cloud.",
        generate_text(9, 5000),
    ]
    assert (
        detect_licenses(model, *unsupported_notices, *plain_texts)
        == [[(UNKNOWN, None)]] * 2 + [[]] * 3
    )


def test_predicted_family_without_template_match_is_unknown(model):
    text = "Licensed under the Mozilla License."
    assert model.classes[model.probabilities(pa.array([text])).argmax()] == "MPL"
    assert detect_licenses(model, text) == [[(UNKNOWN, None)]]


def test_finding_offsets_match_paragraphs_at_end_of_long_document(spark, model):
    notices = [
        "Released under the MIT License.\n",
        "© 2024 Someone. All rights reserved.",
    ]
    text = (
        f"{generate_text(5, 60_000)}.\n{notices[0]}{generate_text(6)}\n\n{notices[1]}"
    )
    scanned_df = scan_licenses(
        with_conflicting_columns(
            create_documents_df(spark, [*make_edge_case_rows(), (100, text)]),
            "findings",
        ),
        model,
    )
    rows = scanned_df.collect()
    (licensed_row,) = [row for row in rows if row.findings]
    assert len(rows) == len(
        make_edge_case_rows()
    ) + 1 and licensed_row.license_families == ["MIT", "proprietary"]
    assert [
        text.encode()[finding.start : finding.end].decode()
        for finding in licensed_row.findings
    ] == notices
    assert_conflicting_columns_preserved(scanned_df)
