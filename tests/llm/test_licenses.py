import pytest

from tests.llm.corpus import (
    SyntheticLanguage,
    to_multiset,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)
from tillworks.llm.license_templates import BSD, MIT, TEMPLATES, LicenseTemplate
from tillworks.llm.licenses import WINDOW_SIZES, LicenseScanSettings, scan_licenses


def run_license_scan(spark, texts, *options):
    return sorted(scan_licenses(table(spark, enumerate(texts)), *options).collect())


def test_detects_each_template_at_every_offset_without_false_positives(spark):
    language = SyntheticLanguage()
    cases = [
        (template, "É€😀 " + language.prose(offset) + "\n")
        for template in TEMPLATES
        for offset in range(9)
    ]
    texts = [
        prefix + template.text.upper() + " " + language.prose(len(prefix) % 3)
        for template, prefix in cases
    ]
    for (template, prefix), row in zip(cases, run_license_scan(spark, texts)):
        span = len(prefix), len(prefix + template.text.rstrip(".:"))
        assert [tuple(match) for match in row.matches] == [
            (template.license, template.terms, 1.0, *span)
        ]


def test_edited_license_detection_matches_brute_force(spark):
    language = SyntheticLanguage()
    template = [f"clause{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in range(90)]
    copies = [
        [word if language.random.random() > 0.07 else "edit" for word in template]
        for _ in range(300)
    ]
    template_shingles = set(zip(template, template[1:], template[2:]))
    containments = [
        len(template_shingles & set(zip(copy, copy[1:], copy[2:])))
        / len(template_shingles)
        for copy in copies
    ]
    texts = [
        " ".join([*language.words(n), *copy, *language.words(50)])
        for n, copy in enumerate(copies)
    ]
    rows = run_license_scan(
        spark, texts, [LicenseTemplate("Own", "permissive", " ".join(template))]
    )
    assert [[match.containment for match in row.matches] for row in rows] == [
        [score] * (score >= 0.8) for score in containments
    ]
    assert 100 < sum(score >= 0.8 for score in containments) < 200


def test_reports_strictest_terms_and_ignores_unknown_versions(spark):
    filler = SyntheticLanguage().prose(30_000)
    texts = [
        f"All rights reserved. {BSD} {filler} {MIT} {filler} {MIT}",
        "Licensed under the GNU General Public License, version 7.",
        "Licensed under CC BY-NC 4.0. Released under the MIT License.",
    ]
    assert [
        (len(row.matches), row.licenses, row.terms)
        for row in run_license_scan(spark, texts)
    ] == [
        (4, ["BSD-2-Clause", "LicenseRef-All-Rights-Reserved", "MIT"], "reserved"),
        (0, [], None),
        (2, ["CC-BY-NC-4.0", "MIT"], "non_commercial"),
    ]


@pytest.mark.parametrize("window", WINDOW_SIZES)
def test_lsh_bands_meet_target_recall(window):
    settings = LicenseScanSettings()
    assert (
        1
        - (1 - settings.similarity(window) ** settings.band_rows)
        ** settings.bands(window)
        >= 0.999
    )


def test_edge_case_rows_empty_input_and_short_template(spark):
    actual_df = scan_licenses(
        with_conflicting_columns(table(spark, make_edge_case_rows(), partitions=16))
    )
    assert to_multiset(actual_df) == to_multiset(
        [(doc_id, [], [], None) for doc_id, _ in make_edge_case_rows()]
    )
    assert run_license_scan(spark, []) == []
    with pytest.raises(ValueError, match="whole shingle"):
        run_license_scan(
            spark, [], [LicenseTemplate("Short", "permissive", "two words")]
        )
