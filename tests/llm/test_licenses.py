"""Whole licences, notices and changed conditions, in texts made up for the tests."""

from __future__ import annotations

import re

import pytest

from laborcost.llm import licenses

TEXTS = licenses.license_texts()


def plain(markup: str, optional: bool) -> str:
    """The licence as it may stand in a text: with or without its optional regions, and with a holder's name."""
    markup = markup.replace("{{12}}", "Jane Doe and friends")
    while "[[" in markup:
        markup = re.sub(r"\[\[((?:(?!\[\[|\]\]).)*)\]\]", r" \1 " if optional else " ", markup, flags=re.S)
    return markup


@pytest.mark.parametrize("label, markup", TEXTS, ids=[f"{label}-{i}" for i, (label, _) in enumerate(TEXTS)])
def test_a_whole_licence_is_accepted_and_a_changed_one_is_not(label, markup):
    found = lambda text: licenses.scan(text.encode().lower(), tuple(TEXTS))[1]
    for optional in (True, False):
        text = plain(markup, optional)
        assert found(f"Copyright 2020 Jane Doe. License:\n{text}\nint main() {{}}") == [label]
        assert found(" * " + text.replace("\n", "\n * ").upper()) == [label]
        words = text.split(" ")
        half = len(words) // 2
        assert found(" ".join(words[:half])) == []
        assert found(" ".join([*words[:half], "and you must pay us monthly and say so in every copy of your own work", *words[half:]])) == []


def test_rows(spark):
    mit = plain(dict(TEXTS)["mit"], False)
    rows = [(1, mit), (2, "Released under the MIT License."), (3, "You may not use this file except in compliance with the license of mozilla"),
            (4, mit[:500] + " you must pay us monthly"), (5, "This work is licensed under the GNU General Public License, version 3."), (6, None), (7, ""), (7, ""),
            (8, "Licensed under CC BY-NC 4.0 " + "permission " * 20000), (None, "the apache license")]
    found = licenses.find_licenses(spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, notices string"))
    got = [(r["doc_id"], [p["label"] for p in r["phrases"]], r["licenses"], r["notices"]) for r in found.collect()]
    wanted = [(1, [], ["mit"], []), (2, ["mit"], [], ["mit"]), (3, [], [], []), (4, [], [], []), (5, ["gpl"], [], ["gpl"]), (6, [], [], []), (7, [], [], []), (7, [], [], []),
              (8, [], [], ["cc-by-nc"]), (None, ["apache"], [], [])]
    assert sorted(got, key=str) == sorted(wanted, key=str)
    assert licenses.find_licenses(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
