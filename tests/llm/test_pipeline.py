"""The corpus pipeline as a whole, on documents made up for the test, and operators on empty tables."""

import os

import numpy as np
import sentencepiece

import corpus_pipeline
from cabflow.llm import chat, jobs, packing

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def clean(seed: int, n: int = 120) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"{rng.choice(['tor', 'mel', 'quin', 'lo', 'ses'])}{rng.integers(5000)}" for _ in range(n))


def saved(spark, folder, rows):
    docs = spark.createDataFrame([(i, t, "en", s, None) for i, t, s in rows], SCHEMA)
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    return folder


def test_stages_keep_clean_documents_and_one_of_each_copy(spark, scratch_dir):
    shared = "A line of more than twenty letters that many documents hold."
    rows = [(i, clean(i), f"s{i % 3}") for i in range(60)]
    rows += [(100 + i, clean(0), "s0") for i in range(5)] + [(110, clean(1).replace("tor", "rot", 1), "s1")]
    rows += [(200 + i, f"{shared}\n{clean(200 + i)}", "s2") for i in range(4)]
    rows += [(300, None, "s0"), (301, "", None), (302, "too short", "s1"), (303, "same words again " * 80, "s1")]
    got = corpus_pipeline.run(spark, saved(spark, scratch_dir, rows)).collect()
    assert sorted(r.position for r in got) == list(range(len(got)))
    taken = {r.doc_id for r in got}
    texts = {i: t for i, t, _ in rows}
    # Exact copies of one line stay in the last document that holds it, near copies in the first.
    # Rejected texts never get into the mix; a source over its target drops some, one short of it repeats them.
    assert taken <= {*range(1, 60), 104, *range(200, 204)}
    assert {*range(3, 60, 3), 104} <= taken
    library = sentencepiece.SentencePieceProcessor(model_file=jobs.vocabulary("piece_bpe_32k.model"))
    for r in got:
        text = texts[r.doc_id]
        assert r.ids == library.encode(text.removeprefix(shared + "\n") if 200 <= r.doc_id < 203 else text)


def test_stages_return_the_columns_of_documents(spark, scratch_dir):
    folder = saved(spark, scratch_dir, [(i, clean(i), "s") for i in range(3)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_empty_tables_give_empty_results(spark, scratch_dir):
    folder = saved(spark, scratch_dir, [])
    assert corpus_pipeline.run(spark, folder).count() == 0
    for job in (jobs.encode_pieces, jobs.write_token_ids):
        assert job(spark, folder).count() == 0
    assert chat.rotate(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")).count() == 0
    assert packing.crc32(np.zeros(0, int)) == 0
