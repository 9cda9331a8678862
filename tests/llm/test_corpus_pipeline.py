"""The whole pipeline on a small made-up corpus whose result is known."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from solvolt.llm.storage import stored

INSULTS = ["blockhead", "nitwit", "dunderpate"]


def test_pipeline_keeps_the_expected_documents(spark, tmp_path):
    rng = np.random.default_rng(12)
    pool = [f"{a}{b}{c}" for a in ("ri", "sto", "lu", "ha") for b in ("ver", "ne", "mi", "lo") for c in ("", "s", "ta")]

    def prose(n: int) -> str:
        return " ".join(rng.choice(pool, n))

    item = prose(30)
    texts = [prose(60) for _ in range(200)]
    toxic = set(range(0, 200, 4))
    for i in toxic:
        words = texts[i].split()
        words[10:40:10] = INSULTS
        texts[i] = " ".join(words)
    footer = "read more on our page"
    for i in range(1, 60, 3):
        texts[i] += f"\n{footer}"
    texts += [texts[1], texts[5] + " end", f"{prose(40)} {item} {prose(40)}", None, ""]
    folder = str(tmp_path)
    rows = [(i, text, "xx", "made up", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(160)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.columns
        docs = stored(stage(spark, docs, folder), "stage")
        assert docs.columns == before
        kept.append({r.doc_id: r.text for r in docs.collect()})
    clean = set(range(205)) - toxic
    assert set(kept[0]) == clean and set(kept[1]) == clean
    assert all(footer not in (text or "") for text in kept[1].values()) and kept[1][2] == texts[2]
    assert set(kept[2]) == clean - {200, 201} and set(kept[3]) == clean - {200, 201, 202}
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == set(kept[3])
    # A few documents don't add up to full sequences; one more than the tokens need is the best for these.
    assert len({r.sequence_id for r in packed}) <= -(-sum(r.length for r in packed) // 1024) + 1
