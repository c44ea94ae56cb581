"""Repeated passages of short lines, in texts made up for the tests."""

from __future__ import annotations

import random

from laborcost.llm import line_chunks


def test_passages_of_short_lines_are_removed_whole(spark):
    rng = random.Random(3)
    line = lambda n=18: " ".join(str(rng.random()) for _ in range(n))
    alone, rows, wanted = line(5), [], {}
    for n in (2, 3, 4, 5, 9) * 4:
        passage = [line() for _ in range(n)]
        passage.insert(1, "")
        for copy in range(3):
            before, after = ([line(4) for _ in range(rng.randint(1, 4))] for _ in range(2))
            after += [alone, line(3)]
            wanted[len(rows)] = (before + passage + after if copy == 0 else before + after, 0 if copy == 0 else n + 1)
            rows.append((len(rows), "\n".join(before + passage + after)))
    found = line_chunks.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc"]["doc_id"]: (r["doc"]["text"].split("\n"), r["n_removed"]) for r in found} == wanted
