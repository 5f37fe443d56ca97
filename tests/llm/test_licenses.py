import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hustings.llm.license_templates import read_license_texts, standard_templates
from hustings.llm.licenses import align, scan_licenses, winnow
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_documents,
    generate_words,
    text_of,
)
from tests.support import assert_rows, collect_tuples

TEMPLATES = standard_templates()


def collect_license_findings(
    spark, texts: list[str], templates: list = TEMPLATES
) -> list[tuple]:
    """Return the document ID, license name, coverage and matched text of each finding."""
    findings = collect_tuples(
        scan_licenses(make_documents_df(spark, list(enumerate(texts))), templates)
    )
    return [
        (n, name, coverage, texts[n][start:end])
        for n, name, coverage, _, start, end in findings
    ]


def test_distinguishes_each_template_from_similar_licenses(spark):
    texts = [
        f"Déjà vu 😀\n{template_text}\nand so on" for _, template_text in TEMPLATES
    ]
    expected = [
        (n, name, 1.0, text.strip("\n./")) for n, (name, text) in enumerate(TEMPLATES)
    ]
    assert_rows(collect_license_findings(spark, texts), expected)


def test_detects_reflowed_and_edited_license_with_coverage(spark):
    words = TEMPLATES[0][1].replace('"', "”").upper().split()
    words[30:35], words[90:90] = [], generate_words(0, 8)
    ((_, name, coverage, span),) = collect_license_findings(
        spark, ["// " + "\n// ".join(words)]
    )
    assert (name, coverage) == ("MIT", pytest.approx(1 - 5 / 163))
    assert span.startswith("PERMISSION") and span.endswith("SOFTWARE")


def test_detects_long_license_excerpts_with_coverage(spark):
    mit = TEMPLATES[0][1]
    gpl = dict(TEMPLATES)["GPL-3.0-or-later"]
    texts = [
        mit.partition("THE SOFTWARE IS PROVIDED")[0],
        gpl.replace("either ", "").partition(", or (at")[0],
        mit[:400],
        " ".join(mit.split()[:25]),
    ]
    findings = sorted(collect_license_findings(spark, texts))
    assert [row[:3] for row in findings] == [
        (0, "MIT", 87 / 163),
        (1, "GPL-3.0-only", 1.0),
        (2, "MIT", 62 / 163),
        (3, "MIT", 25 / 163),
    ]
    assert findings[0][3] == texts[0].strip("\n.")


def test_partial_match_only_overrides_notice_of_same_license(spark):
    bsd_2_clause = dict(TEMPLATES)["BSD-2-Clause"]
    apache = TEMPLATES[3][1].partition(" Unless")[0]
    # The appended sentence is synthetic, written to resemble the third BSD clause.
    texts = [bsd_2_clause + "The name of the copyright holder is below.", apache]
    findings = [
        (name, span)
        for _, name, _, span in sorted(collect_license_findings(spark, texts))
    ]
    assert findings == [
        ("BSD-2-Clause", bsd_2_clause.strip("\n.")),
        ("Apache-2.0", apache.strip()),
    ]


@pytest.mark.skipif(
    not read_license_texts(), reason="this system keeps no licence texts"
)
def test_full_and_terms_only_licenses_yield_one_finding_each(spark):
    full_licenses = read_license_texts()
    terms = [
        (name, text.partition("END OF TERMS")[0])
        for name, text in full_licenses
        if "GPL" in name
    ]
    names, texts = zip(*full_licenses, *terms, *TEMPLATES)
    findings = sorted(collect_license_findings(spark, texts, TEMPLATES + full_licenses))
    assert [name for _, name, _, _ in findings] == list(names)
    assert all(
        len(span) > 0.99 * len(texts[n].strip("\n ./")) for n, _, _, span in findings
    )


def test_reads_license_texts_from_custom_directory(tmp_path):
    (tmp_path / "Made-Up-1.0.txt").write_text("Do as you please")
    (tmp_path / "README").write_text("Not a licence")
    assert read_license_texts(str(tmp_path)) == [("Made-Up-1.0", "Do as you please")]
    assert read_license_texts(f"{tmp_path}/absent") == []


def test_scan_matches_brute_force_alignment(spark):
    def tokenize(text: str) -> list[str]:
        return re.findall("[a-z0-9]+", text.lower())

    def find_best_match(words: list[str]) -> tuple[str, float]:
        candidates = [
            (align(template, words, -len(template), len(words)), name, template)
            for name, template in templates
        ]
        alignment, name, template = min(
            candidates, key=lambda x: (-x[0].score, len(x[2]))
        )
        return name, alignment.matched / len(template)

    templates = [(name, tokenize(template_text)) for name, template_text in TEMPLATES]
    long_templates = [template for _, template in templates if len(template) > 60][:9]
    texts = [
        generate_words(n, 9)
        + apply_random_edits(template, 3, n)
        + generate_words(-n, 9)
        for n, template in enumerate(long_templates)
    ]
    findings = sorted(collect_license_findings(spark, list(map(text_of, texts))))
    assert [row[1:3] for row in findings] == list(map(find_best_match, texts))


def test_ignores_short_license_fragments(spark):
    mit_prefix = " ".join(TEMPLATES[0][1].split()[:24])
    texts = [mit_prefix, "licensed under the sun", "all rights", "reserved"]
    assert collect_license_findings(spark, texts) == []


def test_edge_case_rows_and_repeated_notices(spark):
    notice = "All rights reserved. "
    filler = text_of(generate_words(0, 30_000)) + " "
    rows = [
        *make_edge_case_documents(),
        (None, notice * 2),
        (20, filler + notice),
        (20, filler + notice),
    ]
    findings_df = scan_licenses(make_documents_df(spark, rows), TEMPLATES).select(
        "doc_id", "span_start"
    )
    assert_rows(
        findings_df,
        [(None, 0), (None, len(notice)), (20, len(filler)), (20, len(filler))],
    )


def test_empty_input_or_no_templates(spark):
    assert_rows(scan_licenses(make_documents_df(spark, []), TEMPLATES), [])
    assert_rows(
        scan_licenses(make_documents_df(spark, [(1, "All rights reserved")]), []), []
    )


def test_rejects_template_with_fewer_than_three_words(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(make_documents_df(spark, []), [("MIT", "MIT License")])


@given(st.lists(st.integers(0, 9), min_size=4, max_size=40))
def test_winnowing_selects_rightmost_minimum_of_each_window(hashes):
    selected = set(winnow(np.array(hashes), 4).tolist())
    windows = [range(start, start + 4) for start in range(len(hashes) - 3)]
    assert selected == {
        min(reversed(window), key=hashes.__getitem__) for window in windows
    }


@given(*[st.lists(st.integers(0, 3), max_size=12)] * 2)
def test_full_band_alignment_matches_smith_waterman(template, words):
    scores = np.zeros((len(template) + 1, len(words) + 1), int)
    for row, template_word in enumerate(template):
        for col, word in enumerate(words):
            diagonal = scores[row, col] + (2 if word == template_word else -1)
            gap = max(scores[row, col + 1], scores[row + 1, col]) - 1
            scores[row + 1, col + 1] = max(0, diagonal, gap)
    assert align(template, words, -12, 12).score == scores.max()
