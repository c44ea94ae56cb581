"""Related documents share sequences wherever they stand, on texts made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

from laborcost.llm import packing


def test_related_documents_of_other_partitions_are_packed_together(spark):
    rng = random.Random(5)
    subjects = ["river water flood bridge", "music piano concert singer", "court judge lawyer trial", "engine wheel motor driver",
                "bread oven flour butter", "planet orbit telescope star", "goal football player team", "doctor patient hospital nurse"]
    common = "the of and to in that was for with as on at by from this have not are but had".split()
    text = lambda words: " ".join(rng.choice(words.split()) if rng.random() < 0.3 else rng.choice(common) for _ in range(1000))
    # Every partition holds one document of each subject.
    rows = [(part * 8 + i, text(words)) for part in range(8) for i, words in enumerate(subjects)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 8), "doc_id bigint, text string")
    sequences = defaultdict(lambda: defaultdict(int))
    for r in packing.pack(docs).collect():
        sequences[r["sequence_id"]][r["doc_id"] % 8] += r["length"]
    largest = sum(max(s.values()) for s in sequences.values())
    assert largest > 0.7 * sum(sum(s.values()) for s in sequences.values())
