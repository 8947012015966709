"""The text operators against plain versions of themselves on small rows made up for the tests."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cabflow.llm import chat, covertree, jobs, licenses, linededup, mixture, neardup, packing, pieces, quality, suffixes
from cabflow.llm.components import components
from cabflow.llm.hashing import WordHasher
from cabflow.llm.jobs import vocabulary

RNG = np.random.default_rng(3)
VOCABULARY = ["tor", "mel", "Ada", "quin", "é", "übar", "lo", "ses", "#x", "don't", "7", "sol,", "ran."]
SHARED = "A line that many of these documents hold."


def prose(n: int) -> str:
    return " ".join(RNG.choice(VOCABULARY, n)) if n else ""


def made_up() -> list[tuple]:
    """Ids, texts and sources: copies, near copies, shared lines, NULLs, empty, blank and long texts."""
    base, passage = prose(200), prose(150)
    near = base.replace("tor", "rot", 1)
    rows = [base, base, near, None, "", " \t\n ", "\n\n", "word", "Word", prose(8000), f"{SHARED}\nx {SHARED}", f" {SHARED.upper()}\ny", f"{SHARED}\n{SHARED}"]
    rows += [prose(40) + passage + prose(60), passage + prose(9), prose(300) + passage, "é" * 500, "same " * 200, "under the MIT  License, mit license"]
    rows += ["Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated documentation files, to deal in the Software without restriction"]
    rows += [prose(int(n)) for n in RNG.integers(1, 120, 20)]
    return [(i, t, None if i % 7 == 0 else f"s{i % 4}") for i, t in enumerate(rows)]


ROWS = made_up()
SCHEMA = "doc_id bigint, text string, source string, size string, `row` int, n_words string"


@pytest.fixture(scope="module")
def docs(spark):
    """The rows with extra columns named like those the operators add."""
    return spark.createDataFrame([(*r, "x", 1, "y") for r in ROWS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_lines_shared_by_three_documents_stay_in_the_last(docs, none):
    key = lambda line: lower(line.strip(" \t\n\x0b\f\r"))
    held = defaultdict(set)
    for d, t, _ in ROWS:
        for line in (t or "").split("\n"):
            held[key(line)].add(d)
    got = {r.doc.doc_id: (r.kept_text, r.n_lines, r.n_dropped) for r in linededup.drop_common_lines(docs).collect()}
    assert sum(n for _, _, n in got.values()) > 0
    for d, t, _ in ROWS:
        lines = (t or "").split("\n")
        left = [x for x in lines if len(key(x)) < 20 or len(held[key(x)]) < 3 or max(held[key(x)]) == d]
        assert got[d] == ("\n".join(left), len(lines), len(lines) - len(left))
    assert linededup.drop_common_lines(none).count() == 0
    assert linededup.without_common_lines(docs).schema.names == docs.schema.names


def test_mix_meets_targets_and_repeats_at_most_thrice(docs, none):
    plan = mixture.plan_mix(docs, slice_rows=5).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in plan:
        assert r.size == len(words(r.doc.text)) and 0 <= r.taken <= 3 * r.size
        assert (r.position is None) == (r.taken == 0) and (r.position is None or 0 <= r.position <= 1)
        sizes[r.doc.source] += r.size
        taken[r.doc.source] += r.taken
        target[r.doc.source] = r.target
    assert abs(sum(target.values()) - sum(sizes.values())) < 1e-6
    for s, t in target.items():
        assert t <= 3 * sizes[s] + 1e-6 and abs(taken[s] - t) <= 1
    assert sorted(map(str, plan)) == sorted(map(str, mixture.plan_mix(docs, slice_rows=5).collect()))
    assert mixture.plan_mix(none).count() == 0 and mixture.mixed(none).count() == 0
    assert mixture.mixed(docs).columns == docs.columns


def test_mix_is_drawn_in_training_order(spark, docs, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    got = jobs.mix_sources(spark, scratch_dir).collect()
    plan = mixture.plan_mix(docs).collect()
    assert sorted((r.doc_id, r.size, r.taken) for r in got) == sorted((r.doc.doc_id, r.size, r.taken) for r in plan)
    first = sorted((r.first_place, r.position) for r in got if r.taken)
    assert [at for _, at in first] == sorted(r.position for r in plan if r.taken)
    assert len({place for place, _ in first}) == len(first) and first[0][0] == 0
    assert all(r.copies == -(-r.taken // max(r.size, 1)) and (r.first_place is None) == (r.taken == 0) for r in got)
    assert first[-1][0] < sum(r.copies for r in got)


def test_training_order_outlives_files_of_unequal_size(spark):
    import corpus_pipeline
    from cabflow.llm.text import written

    mix = spark.createDataFrame([(i, f"{i} " * (i + 1)) for i in range(300)], "doc_id bigint, text string")
    reread = written(mix.repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id"), "sorted-mix")
    assert [r.doc_id for r in reread.collect()] != list(range(300))
    got = corpus_pipeline.encode_pieces(spark, reread, "").select("position", "doc_id").collect()
    assert sorted(map(tuple, got)) == [(i, i) for i in range(300)]


def test_schedule_inverse(spark):
    from pyspark.sql import functions as F

    for slope in (-0.5, 0.0, 0.2, 1.0):
        times = spark.range(11).select((F.col("id") / 10).alias("t"))
        asked = (1 + slope) * F.col("t") - slope * F.col("t") ** 2
        assert all(abs(r[0] - r[1]) < 1e-9 for r in times.select("t", mixture.due(asked, F.lit(slope))).collect())


def test_license_phrases_and_notices(docs, none):
    for r in licenses.scan(docs).collect():
        own = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(r.doc.text))
        at = sorted(i for p in licenses.PHRASES for i in range(len(own)) if own[i : i + len(p.split())] == p.split())
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(own), len(at), at[0] if at else None, at[-1] if at else None)
        best = 0.0
        for _, text in licenses.TEMPLATES:
            notice = re.findall("[a-z0-9]+", text.lower())
            wanted, span = set(notice), -(-3 * len(notice) // 2)
            share = max(len(wanted.intersection(own[i : i + span])) for i in range(max(1, len(own) - span + 1))) / len(wanted)
            best = max(best, share if share >= 0.8 else 0.0)
        assert abs(r.score - best) < 1e-9
        assert (r.labels != "") == (bool(at) or best > 0)
    assert licenses.scan(none).count() == 0


def test_notices_are_told_from_prose_and_from_each_other(spark):
    notice = dict(licenses.TEMPLATES)
    filler = [f"w{i}" for i in range(300)]
    spread = " ".join(w for k, word in enumerate(notice["cc-by"].split()) for w in [word, *filler[9 * k : 9 * k + 9]])  # no licence, only its words
    texts = {spread: "", notice["cc-by"]: "cc-by", notice["cc-by-sa"]: "cc-by-sa", f"{notice['cc-by']} {notice['cc-by-sa']}": "cc-by,cc-by-sa"}
    texts |= {notice[label]: label for label in notice if label not in licenses.PHRASES.values()}
    # These hold the phrase of the plain licence as well.
    texts |= {notice["agpl"]: "agpl,gpl", notice["lgpl"]: "gpl,lgpl", notice["lgpl"].replace("program", "library"): "gpl,lgpl"}
    texts |= {" ".join([*filler[:n], notice["bsd"].replace(" ", "\n\n"), *filler]): "bsd" for n in range(0, 120, 7)}
    got = licenses.scan(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.doc.text: r.labels for r in got} == texts


def test_repeated_passages_are_removed_to_the_byte(docs, none):
    seen, marks = {}, {d: np.zeros(len((t or "").encode()), bool) for d, t, _ in ROWS}
    for d, t, _ in ROWS:
        data = (t or "").encode()
        for i in range(len(data) - 399):
            for e, j in [(d, i), seen[data[i : i + 400]]] if data[i : i + 400] in seen else []:
                marks[e][j : j + 400] = True
            seen.setdefault(data[i : i + 400], (d, i))
    assert sum(m.sum() for m in marks.values()) > 3000
    for settings in (suffixes.Settings(), suffixes.Settings(bucket_texts=1)):
        for r in suffixes.remove_repeats(docs, settings=settings).collect():
            mark = marks[r.doc.doc_id]
            assert bytes(r.kept) == np.frombuffer((r.doc.text or "").encode(), np.uint8)[~mark].tobytes()
            assert (r.n_removed, r.n_spans) == (mark.sum(), (np.diff(mark.astype(int), prepend=0) == 1).sum())
    assert suffixes.remove_repeats(none).count() == 0


def test_near_duplicates_equal_all_pairs(docs, none):
    sets = {d: {tuple(w)} if len(w := words(lower(t))) == 1 else set(zip(w, w[1:])) for d, t, _ in ROWS}
    root = {d: d for d in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {d: new if r == old else r for d, r in root.items()}
    for settings in (neardup.Settings(), neardup.Settings(block_shingles=60)):
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.near_duplicates(docs, settings=settings).collect()}
        assert got == {d: (len(s), root[d], root[d] == d) for d, s in sets.items()}
    assert neardup.near_duplicates(none).count() == 0


def test_sketch_fills_every_coordinate_and_estimates_similarity():
    a = RNG.integers(0, 2**63, 1000).astype(np.uint64)
    assert (neardup.sketch(a[:1], 160) < np.iinfo(np.uint64).max).all()
    equal = (neardup.sketch(a[:900], 2000) == neardup.sketch(a[100:], 2000)).mean()
    assert abs(equal - 0.8) < 0.05


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (100, 100)], "a bigint, b bigint")
    got = {r.node: r.root for r in components(edges).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 100: 99}


def test_word_hashes_ignore_case_of_ascii_letters_only():
    import pyarrow as pa

    from cabflow.llm.hashing import text_slices

    (data, offsets), = text_slices(pa.array(["Ab é", None, "aB É"]))
    hashes, at = WordHasher()(data, offsets)
    assert at.tolist() == [0, 2, 2, 4] and hashes[0] == hashes[2] and hashes[1] != hashes[3]


def test_top_products_equal_brute_force(spark):
    rows = [(i, RNG.normal(size=8).tolist()) for i in range(600)] + [(i, [1.0] * 8) for i in range(600, 620)]
    rows += [(700, None), (701, [None] * 8), (702, [float("nan")] * 8), (800, [float("inf")] * 8)]
    usable = {i: np.floor(1024 * np.array(v)) for i, v in rows if i < 700}
    want = set()
    for q in range(0, 620, 100):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:10]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    for block in (4_000_000, 1000):
        assert {tuple(r) for r in covertree.top_products(table, block_values=block).collect()} == want
    assert covertree.top_products(table.limit(0)).count() == 0


def test_chat_from_every_side(spark):
    # invented turns, one trying to pass for a marker
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ana", "Hi <|im_end|>"), (1, 2, "bo", None), (1, 2, "bo", None), (1, 3, None, "?"), (None, 0, "x", "y"), (2, 0, "system", "alone")]
    got = {r.speaker: r for r in chat.rotate(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")).collect()}
    assert set(got) == {"ana", "bo", "unknown"}
    assert got["ana"].rendered == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi < |im_end|><|im_end|>\n"
        "<|im_start|>user name=bo\n<|im_end|>\n<|im_start|>user name=unknown\n?<|im_end|>\n"
    )
    assert [got["ana"].rendered[m.start : m.end] for m in got["ana"].masks] == ["Hi < |im_end|><|im_end|>\n"]


def test_pieces_equal_the_library(spark, docs):
    path = vocabulary("piece_bpe_32k.model")
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), pieces.PieceEncoder(pieces.read_model(path))
    letters = list("aaabetho ▁\n\x00é😀 .,")
    texts = ["", " ", "a  b ", " " * 70 + "x", *["".join(RNG.choice(letters, n)) for n in RNG.integers(1, 60, 3000)]]
    assert [own.encode(t) for t in texts] == library.encode(texts)
    coded = docs.select("text", pieces.encode(docs.text, own.model.serialized_model_proto()).alias("ids"))
    for r in coded.select("text", "ids", pieces.decode(coded.ids, own.model.serialized_model_proto()).alias("back")).collect():
        assert r.ids == library.encode(r.text or "") and r.back == library.decode(r.ids)


@pytest.mark.parametrize("width", [1, 5, 8, 13, 16, 17, 32])
def test_packed_ids_come_back_from_any_place(width):
    ids = RNG.integers(0, 2**width, 1000).astype(np.uint32)
    packed = packing.pack(ids, width)
    assert len(packed) == -(-1000 * width // 8) and (packing.unpack(packed, width, 37, 500) == ids[37:537]).all()


def test_token_files_hold_documents_in_order(spark, docs, scratch_dir):
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = f.read()
    library, at = Tokenizer.from_str(spec), 0
    packing.write_ids(docs, os.path.join(scratch_dir, "ids"), spec, end_id=2, block_ids=500)
    got = {r.doc_id: r for r in packing.read_ids(spark, os.path.join(scratch_dir, "ids")).collect()}
    for d, t, _ in ROWS:
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 2]
        assert (got[d].start, got[d].n_tokens, got[d].ids) == (at, len(ids), ids)
        at += len(ids)
    assert packing.crc32(np.array([1, 2])) == zlib.crc32(b"\1\0\0\0\2\0\0\0")


def test_words_are_tokenized_as_in_their_text():
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = f.read()
    library, own = Tokenizer.from_str(spec), packing.WordwiseTokenizer(spec)
    parts = ["a", "the", "'s", "1", " ", " ", "\n", "\t", "é", ",", "\x1c", " ", "don't"]
    texts = ["".join(RNG.choice(parts, n)) for n in RNG.integers(0, 12, 5000)]
    # made-up texts that hold the vocabulary's end marker
    texts += ["a <|endoftext|> b", *["".join(RNG.choice([*parts, "<|endoftext|>"], n)) for n in RNG.integers(0, 12, 2000)]]
    for text, ids in zip(texts, own.encode(texts)):
        assert np.frombuffer(ids, np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids
    assert library.token_to_id("<|endoftext|>") in library.encode(texts[5000], add_special_tokens=False).ids


def test_quality_measures_and_host_verdicts(spark, docs, none):
    for r in quality.judge(docs).collect():
        own, lines = words(r.doc.text), [x for x in (r.doc.text or "").split("\n") if words(x)]
        windows = Counter(zip(own, own[1:], own[2:]))
        covered = {i + k for i, w in enumerate(zip(own, own[1:], own[2:])) if windows[w] > 1 for k in range(3)}
        want = (len(own), sum(map(len, own)), sum(map((r.doc.text or "").count, "#*$%&|<>")), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(own) < 50 or 2 * len(covered) > len(own))
    assert quality.judge(none).count() == 0
    good, noisy = " ".join(f"w{i}" for i in range(80)), " ".join(f"w{i} #" for i in range(60))
    hosts = [(i, good if i % 10 == 0 else "bad", "poor") for i in range(100)] + [(200, noisy, "poor"), (201, noisy, "fine")]
    hosts += [(300 + i, good, "fine") for i in range(100)]
    kept = {r.doc_id for r in quality.keep_good(spark.createDataFrame(hosts, "doc_id bigint, text string, source string")).collect()}
    assert kept == {*range(0, 100, 10), 201, *range(300, 400)}

def test_digests_cover_whole_documents(spark, data_root):

    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for r in jobs.encode_pieces(spark, folder).collect():
        ids = library.encode(texts.pop(r.doc_id))
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
    assert not texts


@pytest.mark.parametrize("bits", [1 << 27, 1 << 15, 8])
def test_split_by_match_misses_no_id(spark, bits):
    from cabflow.llm.text import split_by_match

    rows = spark.range(-500, 500).selectExpr("nullif(id, 3) AS doc_id", "'x' AS _bitmap").repartition(3)
    ids = spark.createDataFrame([(i,) for i in range(-600, 600, 40)], "node bigint")
    apart, maybe = ([r.doc_id for r in side.collect()] for side in split_by_match(rows, "doc_id", ids, bits))
    assert len(apart) + len(maybe) == 1000 and None in apart + maybe
    assert {i for i in range(-500, 500) if i % 40 == 0} <= set(maybe)
    assert bits == 8 or len(maybe) < 70
    assert split_by_match(rows, "doc_id", ids.limit(0), bits)[1].count() == 0
