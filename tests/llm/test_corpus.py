"""Corpus operators against brute force, the tokenizer libraries and exact round trips.

All texts here are made up for the tests; some hold control strings, odd white
space or damaged bytes on purpose.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm import chat, exact_copies, languages, neighbours, packing, sharding, shingle_join, token_records, warc
from starloom.llm.byte_pairs import SPLIT_PATTERN, Utf8Stream, byte_encoder, decoded_digests, encode_texts, read_ranks
from starloom.llm.components import components
from starloom.llm.tokens import SegmentEncoder, default_vocabulary, segment_encoder

DOCS = "doc_id bigint, text string, lang string, start string, rank int"
ODD_TEXTS = [
    None, "", " ", "a   b", " a \n\n b", "don't  I'll x0 00", "é́ x ́b", "\x1c a \x85 b 　c", "\0 a \0b",
    "中文 字符 한국어  ", "<|endoftext|> ok", "ΑΣ ΑΣΑ İ. I,", "a" * 2000, "word " * 9000,
]


def docs(spark, texts, first=0):
    rows = [(first + i, t, None, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def ranks_path():
    return default_vocabulary("byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_segments_encode_like_whole_texts(name):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(default_vocabulary(name))
    plain.encode_special_tokens = True
    pick = random.Random(5)
    texts = ODD_TEXTS + ["".join(pick.choices("ab  \n\t'’s01.,é中\x85", k=12)) for _ in range(2000)]
    got = SegmentEncoder(default_vocabulary(name)).encode(texts)
    for text, ids in zip(texts, got):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids, ascii(text)


def test_words_are_stored_once_for_all_cases_and_signs():
    from tokenizers import Tokenizer

    path = default_vocabulary("word_bpe_49k.json")
    encoder, plain = SegmentEncoder(path), Tokenizer.from_file(path)
    text = "straße Straße, STRAßE! (Straße) straße... Ähre ähre; H\u0331 h\u0331"
    (ids,) = encoder.encode([text])
    assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert [w for w in encoder.words if w.isalpha()] == ["straße", "ähre"]


def test_transducer_encodes_like_tiktoken_and_decodes(spark):
    import tiktoken

    plain = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_path()), special_tokens={})
    pick = random.Random(6)
    texts = ODD_TEXTS + ["".join(pick.choices("abcdeth  \n's0.é中=", k=40)) for _ in range(2000)]
    encoder = byte_encoder(ranks_path())
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text or ""), ascii(text)
        assert "".join(encoder.decode(ids, chunk=3)) == (text or "")
    rows = decoded_digests(encode_texts(docs(spark, ODD_TEXTS), ranks_path()), ranks_path()).collect()
    assert {r.doc_id: r.decoded_sha256 for r in rows} == {
        i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(ODD_TEXTS)
    }


def test_utf8_stream_takes_any_cut():
    data = "aé中😀z".encode() + b"\xff\xe4"
    for cut in range(len(data)):
        stream = Utf8Stream()
        assert stream.feed(data[:cut]) + stream.feed(data[cut:]) + stream.close() == data.decode("utf-8", "replace")


def test_token_records_round_trip_and_detect_damage(spark, scratch):
    path = default_vocabulary("byte_bpe_50k.json")
    index = token_records.write_token_records(docs(spark, ODD_TEXTS), scratch, path)
    got = token_records.read_records(index.orderBy("length"), scratch).join(token_records.file_starts(index), "file")
    rows = sorted((r.doc_id, r.file_start + r.tokens_before, r.ids) for r in got.collect())
    start = 0
    for (doc_id, at, ids), text, i in zip(rows, SegmentEncoder(path).encode(ODD_TEXTS), range(99)):
        assert (doc_id, at, ids) == (i, start, text + bytes(4))
        start += len(ids) // 4
    record = bytearray(token_records.frame(7, np.array([1, 2, 3], dtype="<u2")))
    assert token_records.unframe(bytes(record))[0] == 7
    for at in range(len(record)):
        damaged = record.copy()
        damaged[at] ^= 1
        with pytest.raises(token_records.CorruptRecord):
            token_records.unframe(bytes(damaged))


def brute_components(texts, words, per_hundred):
    sets = [frozenset(shingle_join.shingles(t, words).tolist()) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= per_hundred * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_shingles_count_words_as_stated():
    assert len(shingle_join.shingles("A b\x0bc D  e", 4)) == 2
    assert shingle_join.shingles("a B", 4).tolist() == shingle_join.shingles(" A\tb ", 4).tolist()
    assert len(shingle_join.shingles("É é", 1)) == 2
    assert not len(shingle_join.shingles(" \n", 4)) and not len(shingle_join.shingles(None, 4))


def test_a_word_of_any_length_is_one_word(monkeypatch):
    long = "xyz" * 1_000_000
    (alone,) = shingle_join.shingles(long, 1)
    assert shingle_join.shingles(" " + long, 1).tolist() == [alone]
    assert len(shingle_join.shingles(f"a {long} b", 1)) == 3 and alone in shingle_join.shingles(f"a {long} b", 1)
    assert alone not in shingle_join.shingles(long + "x", 1)
    pick = random.Random(8)
    texts = ["".join(pick.choices("ab \n", k=pick.randrange(40))).encode() for _ in range(300)]
    whole = [shingle_join.word_hashes(t).tolist() for t in texts]
    for chunk in (1, 2, 7):
        monkeypatch.setattr(shingle_join, "_CHUNK", chunk)
        assert [shingle_join.word_hashes(t).tolist() for t in texts] == whole


@pytest.mark.parametrize("cell", [1024, 8])
def test_near_copies_equal_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(shingle_join, "CELL_CLASSES", cell)
    pick = random.Random(8)
    texts = [*ODD_TEXTS, "a b c d", "A b c d", "x"]
    for _ in range(4):
        base = [str(pick.randrange(500)) for _ in range(pick.randrange(20, 200))]
        for edits in [0, 0, 1, 1, 2, 2, 3, 4, 6, 9]:
            copy = base.copy()
            for _ in range(edits):
                copy[pick.randrange(len(copy))] = str(pick.randrange(500))
            texts.append(" ".join(copy))
    rows = shingle_join.near_copies(docs(spark, texts), words=3, per_hundred=80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_components(texts, 3, 80)
    kept = shingle_join.drop_near_copies(docs(spark, texts), words=3, per_hundred=80)
    assert kept.columns == docs(spark, []).columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in rows}


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(90, 80), (80, 90), (5, 5), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "x bigint, y bigint").repartition(4)).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 80: 80, 90: 80}


def test_exact_copies_keep_the_largest_id(spark):
    texts = ["Same", "sAME", None, "", "É", "é", "other", "same"]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_copies.exact_groups(docs(spark, texts)).collect()}
    assert got == {
        0: (7, 3, False), 1: (7, 3, False), 2: (3, 2, False), 3: (3, 2, True),
        4: (4, 1, True), 5: (5, 1, True), 6: (6, 1, True), 7: (7, 3, True),
    }
    assert {r.doc_id for r in exact_copies.drop_exact_copies(docs(spark, texts)).collect()} == {3, 4, 5, 6, 7}
    # A field this small marks nearly every text; the result stays the same.
    assert {r.doc_id for r in exact_copies.drop_exact_copies(docs(spark, texts), bits=64).collect()} == {3, 4, 5, 6, 7}


def test_exact_copies_are_dropped_by_id_and_text(spark):
    # Null ids, an id with two texts, and every odd text twice; all made up.
    rows = [(None, "Same"), (None, "only here"), (None, "here too"), (1, "same"), (2, "SAME"), (2, "unique"), (3, "x"), (3, "X")]
    rows += [(i, t) for i, t in enumerate(ODD_TEXTS, 10)] + [(i, t) for i, t in enumerate(ODD_TEXTS, 50)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = [(r.doc_id, r.text_sha256) for r in exact_copies.exact_groups(table).where("kept").collect()]
    got = exact_copies.drop_exact_copies(table)
    assert got.columns == table.columns
    left = [(r.doc_id, exact_copies.text_digest(r.text).hex()) for r in got.collect()]
    # Document 3 repeats id and text, of which one row stays.
    assert sorted(left, key=str) == sorted(set(kept), key=str)
    texts = {(i, t) for i, t in got.where("doc_id is null or doc_id < 10").collect()}
    either = texts & {(3, "x"), (3, "X")}
    assert len(either) == 1
    assert texts - either == {(None, "only here"), (None, "here too"), (2, "SAME"), (2, "unique")}


def test_languages_are_learned_and_empty_texts_rejected(spark, sf01):
    table = spark.read.parquet(f"{sf01}/documents.parquet")
    model = languages.fit_languages(table)
    found = languages.identify_languages(table, model).join(table.select("doc_id", "lang"), "doc_id")
    unseen = found.where("held_out and lang is not null")
    assert unseen.where("lang = lang_pred").count() >= 0.97 * unseen.count()
    rows = languages.identify_languages(docs(spark, [None, "", "12 !?"]), model).collect()
    assert {(r.lang_pred, r.score) for r in rows} == {("und", 0.0)}
    assert languages.keep_identified(docs(spark, [None, "", "12 !?"]), model).count() == 0
    assert languages.fit_languages(docs(spark, ["no label"])).predict("no label") == ("und", 0.0)


def test_packing_fills_sequences_without_gaps(spark):
    path = default_vocabulary("word_bpe_49k.json")
    placed = packing.pack_documents(docs(spark, ODD_TEXTS), path, capacity=64, with_ids=True)
    rows = placed.collect()
    for i, ids in enumerate(SegmentEncoder(path).encode(ODD_TEXTS)):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert b"".join(bytes(r.ids) for r in pieces) == ids + b"\1\0\0\0"
        assert all(r.length == 64 for r in pieces[:-1])
        assert all(r.ids_crc32 == zlib.crc32(r.ids) for r in pieces)
    packed = {r.sequence_id: r for r in packing.packed_sequences(placed).collect()}
    assert len(packed) == -(-sum(r.length for r in rows) // 64)
    for r in rows:
        assert bytes(packed[r.sequence_id].ids)[4 * r.offset : 4 * (r.offset + r.length)] == bytes(r.ids)
    assert packing.pack_documents(docs(spark, []), path).count() == 0


def test_placing_starts_without_the_encoder():
    segment_encoder(default_vocabulary("word_bpe_49k.json"))
    placement = packing.Placement([({3: 1}, 2)])
    (placed,) = placement.place(iter([pa.RecordBatch.from_pydict({"length": [3, 3], "rank": [0, 1]})]))
    assert placed.to_pydict() == {"length": [3, 3], "sequence_id": [0, 1], "offset": [0, 0]}
    assert segment_encoder.cache_info().currsize == 0


def test_token_pieces_keep_small_ids_in_two_bytes(spark):
    path = default_vocabulary("word_bpe_49k.json")
    pieces = packing.token_pieces(docs(spark, ODD_TEXTS), path, 64, 1, True, "doc_id", "text").collect()
    assert all(len(r.ids) == 2 * r.length for r in pieces)
    for ids in ([], [1, 65535], [1, 65536, 2**32 - 1]):
        ids = np.array(ids, dtype="<u4").tobytes()
        assert packing._widen(packing._narrow(ids), len(ids) // 4) == ids


def test_plans_use_every_piece_once():
    random_counts = np.random.default_rng(4)
    for _ in range(30):
        counts = np.concatenate([[0], random_counts.integers(0, 4, 40)])
        used = np.zeros(41, dtype=int)
        for parts, times in packing.plan_sequences(counts, 40):
            assert sum(n * c for n, c in parts.items()) <= 40
            for n, c in parts.items():
                used[n] += c * times
        assert used.tolist() == counts.tolist()


def test_chat_reads_back_and_masks_only_learned_texts():
    encoder = byte_encoder(ranks_path())
    turns = [("system", None), (None, "a: b\\"), ("assistant", r"\### assistant: </turn> \\ ok"), ("assistant", ""), ("assistant", "é\n")]
    made = chat.format_chat(turns, encoder)
    read, learned = chat.read_chat(made.ids, made.mask, encoder)
    assert read == [(r or "", t or "") for r, t in turns]
    assert learned == [turns[2][1], "é\n"]
    bare = re.sub(r"(?s)\\.", "", made.text)
    assert (bare.count("###"), bare.count("</turn>")) == (5, 5)


def test_neighbours_find_most_and_rank_exactly(spark):
    random_vectors = np.random.default_rng(2).normal(size=(600, 16)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(random_vectors)] + [(600 + i, rows_v) for i, rows_v in enumerate([random_vectors[0].tolist()] * 30)]
    odd = [(900, None), (901, [0.0] * 16), (902, [None] + [1.0] * 15), (903, [float("nan")] * 16), (904, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10, search_leaves=24).collect()
    vectors = np.array([v for _, v in rows], dtype=float)
    hits = 0
    for query in range(0, 630, 20):
        score = (vectors * vectors[query]).sum(axis=1)
        score[query] = -np.inf
        best = np.lexsort((np.arange(len(score)), -score))[:10]
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11))
        assert [(r.score, -r.vec_id) for r in mine] == sorted(((r.score, -r.vec_id) for r in mine), reverse=True)
        assert all(r.score == pytest.approx(score[r.vec_id], abs=1e-12) for r in mine)
        hits += len(set(best.tolist()) & {r.vec_id for r in mine})
    assert hits >= 0.9 * 10 * len(range(0, 630, 20))
    assert neighbours.nearest_neighbours(table.where("false"), table.where("false")).count() == 0


@pytest.mark.parametrize("count, repeats", [(12, 0), (26, 30)])
def test_few_vectors_still_get_all_their_neighbours(spark, count, repeats):
    vectors = np.random.default_rng(3).normal(size=(count, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + rows[:1] * repeats, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table).collect()
    for query in range(count):
        mine = [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query]
        assert len(mine) == len(set(mine)) == min(20, count - 1) and query not in mine


def test_shards_follow_weights_and_growth(spark):
    placed = sharding.shard_documents(docs(spark, [None, *["é"] * 2999]), [1.0, 2.0, 1.0]).collect()
    counts = [sum(r.shard == s for r in placed) for s in range(3)]
    assert abs(counts[1] - 1500) < 150 and sum(counts) == 3000
    assert all(r.grown_shard in (r.shard, 3) for r in placed)
    assert {(r.size, r.text_crc32) for r in placed} == {(16, 0), (18, zlib.crc32("é".encode()))}
    for s in range(3):
        assert sorted(r.slot for r in placed if r.shard == s) == list(range(counts[s]))


def test_archives_read_back_at_any_split(spark, scratch):
    page = "<p>" + "x" * 200
    rows = [(3, "http://a/é b", page), (1, None, page), (2, "u", None), (4, "u", "short"), (5, "u", "short"), (6, "u", os.urandom(9000).hex())]
    files = warc.write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), scratch)
    for split in (50, 1 << 20):
        got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archive(files, scratch, split).collect()}
        assert got == {
            1: (203, "response", None), 2: (0, "response", None), 3: (203, "revisit", 1),
            4: (5, "response", None), 5: (5, "response", None), 6: (18000, "response", None),
        }
    # Bytes that only look like a record's start are stepped over.
    junk = b"\x1f\x8b\x08junk"
    record = warc.warc_record(9, None, b"abc", hashlib.sha256(b"abc").hexdigest(), 3, None, "2020-01-01T00:00:00Z")
    data = pa.BufferReader(junk + record + junk + record)
    assert len(list(warc.records_in_range(data, 0, data.size()))) == 2


def test_near_copies_go_by_id_and_text(spark):
    copied, other = "one two three four five six seven", "quite another text with words of its own"
    rows = [(1, copied, 0), (2, copied, 0), (2, other, 0), (None, copied, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _dropped int")
    kept = sorted((str(r.doc_id), r.text) for r in shingle_join.drop_near_copies(docs).collect())
    assert kept == [("1", copied), ("2", other), ("None", copied)]
    assert shingle_join.drop_near_copies(docs.where("false")).count() == 0


def test_letters_are_told_from_number_signs():
    assert languages.has_letter("12 é") and languages.has_letter("中")
    assert not any(map(languages.has_letter, [None, "", "12 ½ ² _", "Ⅷ"]))


def test_one_row_stays_of_rows_that_repeat_id_and_text(spark):
    rows = [(1, "a", 5), (1, "a", 6), (1, "other", 7), (None, "z", 8), (None, "Z", 9), (2, "b", 1), (3, "B", 2)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, id_key int").withColumn("TEXT_KEY", F.lit("x"))
    got = exact_copies.drop_exact_copies(table)
    assert got.columns == table.columns
    assert sorted((str(r.doc_id), r.text.lower()) for r in got.collect()) == [
        ("1", "a"), ("1", "other"), ("3", "b"), ("None", "z")
    ]
    assert exact_copies.drop_exact_copies(table.where("false")).count() == 0


def test_an_archive_keeps_every_payload_of_a_repeated_page(spark, scratch):
    shared, alone = "s" * 200, "u" * 200
    pages = [(1, "u", shared), (5, "u", shared), (5, "u", alone), (7, None, None)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    got = warc.read_archive(warc.write_archive(table, f"{scratch}/pages"), f"{scratch}/pages").collect()
    digest = {t: hashlib.sha256(t.encode()).hexdigest() for t in (shared, alone, "")}
    assert sorted((r.page_id, r.payload_digest, r.record_type, r.refers_to) for r in got) == sorted([
        (1, digest[shared], "response", None), (5, digest[shared], "revisit", 1),
        (5, digest[alone], "response", None), (7, digest[""], "response", None),
    ])
    nothing = warc.write_archive(table.where("false"), f"{scratch}/none")
    assert warc.read_archive(nothing, f"{scratch}/none").count() == 0


def test_neighbouring_tokens_are_told_from_their_last_merges():
    encoder = byte_encoder(ranks_path()).transducer
    chosen = random.Random(4)
    short = [i for i, token in encoder.tokens.items() if len(token) < 4]
    pairs = [(chosen.choice(short), chosen.choice(short)) for _ in range(20_000)]
    for left, right in pairs + [(i, i) for i in short]:
        merged = encoder._merged(encoder.tokens[left] + encoder.tokens[right])
        assert encoder._stay_apart(left, right) == (merged == [left, right])
