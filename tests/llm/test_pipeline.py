"""The whole corpus pipeline over made-up documents with one planted case per stage."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from stresslens.llm.tokenizing import tokenizer_path
from test_corpus_operators import prose


def test_every_stage_takes_its_case_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(21)
    clean = {k: prose(rng, 60) for k in range(60)}
    junk = {100 + k: " ".join(w + "***" for w in prose(rng, 60).split()) for k in range(40)}
    notice = prose(rng, 12)
    noticed = {200 + k: prose(rng, 50) for k in range(12)}
    copies = {300: clean[5], 301: clean[5].replace(clean[5].split()[30], "edited", 1)}
    item = prose(rng, 15)
    leaks = {400: f"{prose(rng, 30)} {item} {prose(rng, 30)}", 401: f"{prose(rng, 30)} {item.replace(item.split()[7], item.split()[7][:-2] + 'xy')} {prose(rng, 30)}"}
    texts = {**clean, **junk, **{k: f"{t}\n{notice}" for k, t in noticed.items()}, **copies, **leaks}
    rows = [(k, t, "en", f"s{k % 3}", len(t)) for k, t in texts.items()]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k < 100), 0) for k in [*clean, *junk]], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    pieces = sorted(corpus_pipeline.run(spark, folder).collect(), key=lambda p: (p["doc_id"], p["start"]))
    ids: dict[int, list[int]] = {}
    for piece in pieces:
        ids.setdefault(piece["doc_id"], []).extend(np.frombuffer(piece["ids"], dtype="<u4").tolist())
    encode = Tokenizer.from_file(tokenizer_path()).encode
    assert ids == {k: [*encode(t, add_special_tokens=False).ids, 1] for k, t in {**clean, **noticed}.items()}
