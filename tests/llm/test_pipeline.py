"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from basketry.llm.tokens import default_tokenizer_file
from tests.llm.corpus import DOCUMENTS_SCHEMA, prose
from tests.support import make_df


def test_packed_sequences_reflect_every_stage(spark, tmp_path):
    sources = ["small"] * 10 + ["medium"] * 10 + ["large"] * 100
    bodies = [prose(150, n).replace("\n", " ") for n in range(120)]
    rows = [
        (n, f"kalo {sources[n]}\n{body}", "xx", sources[n], 0)
        for n, body in enumerate(bodies)
    ]
    rows += [
        (200, "too short", "xx", "small", 0),
        (201, "kalo miren " * 80, "xx", "small", 0),
        (202, f"kalo medium\n{bodies[0]}", "xx", "medium", 0),
    ]
    make_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()

    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    texts = {
        c.doc_id: tokenizer.decode(np.frombuffer(c.ids, "<u4")[:-1].tolist())
        for c in chunks
    }
    assert len(texts) == len(chunks)
    assert set(range(20)) <= set(texts) <= set(range(120))
    assert all(text == bodies[doc_id] for doc_id, text in texts.items())
    # Sources average 40 documents, so the source with 100 has an effective size of 64.
    # Mixing continues until a source is exhausted.
    assert 64 <= len(texts) - 20 <= 70
    assert len({chunk.sequence_id for chunk in chunks}) <= len(chunks) / 2 + 1


def test_packing_preserves_mix_order(spark, tmp_path):
    # Each text fills over half a sequence, so no two texts are packed together.
    rows = [(n, " a" * (600 + n), "xx", "ab"[n // 20], 0) for n in range(40)]
    mixed_df = corpus_pipeline.mix_sources(
        spark, make_df(spark, DOCUMENTS_SCHEMA, rows), "unused"
    )
    mixed_df.write.parquet(f"{tmp_path}/mix")
    chunks_df = corpus_pipeline.pack_sequences(
        spark, spark.read.parquet(f"{tmp_path}/mix"), "unused"
    )
    assert [
        chunk.doc_id // 20 for chunk in chunks_df.orderBy("sequence_id").collect()
    ] == [0, 1] * 20
