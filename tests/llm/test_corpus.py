"""Text-corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cardwatch.llm import benchmark_leaks, chat, language, near_copies, neighbours, packing, pii, quality, simple8b, token_files, warc
from cardwatch.llm.text import utf8
from cardwatch.llm.tokens import encoder

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " ", "a", "a  b \n\n c", "É 日本 語 。", "x" * 5000, "1,000.5 it's, 'S", "same words here again and again", "same words here again and again"]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS)


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice(["ta", "re", "mo", "li", "su", "ne"]) for _ in range(r.randint(1, 4))) for _ in range(n))


@pytest.mark.parametrize("bits", [1, 16, 60, 64])
def test_word_coding_round_trip(bits):
    r = np.random.default_rng(bits)
    size = r.integers(0, 700, 6)
    at = np.concatenate([[0], np.cumsum(size)])
    ids = r.integers(0, 1 << 63, at[-1], dtype=np.uint64) * np.uint64(2) >> np.uint64(64 - bits)
    words, word_at, blocks, block_at = simple8b.encode(ids, at)
    back = simple8b.decode(words, blocks + np.repeat(word_at[:-1], np.diff(block_at)), simple8b.block_lengths(size))
    assert (back == ids).all()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_whole_text(name):
    known, whole = encoder(token_files.tokenizer_file(name)), Tokenizer.from_str(token_files.tokenizer_file(name))
    texts = [t or "" for t in ODD_TEXTS] + ["a \n b", "\n\n\n  a\n\n b  ", "a\x85 \x85b\xa0  c", "a <|endoftext|> b<|endoftext|>.", "<s>[UNK] </s>[SEP]x", prose(1, 300)]
    ids, at = known.encode(*utf8(pa.array(texts)))
    for i, text in enumerate(texts):
        assert list(ids[at[i]:at[i + 1]]) == whole.encode(text, add_special_tokens=False).ids


def test_token_files_hold_documents_in_order(spark, tmp_path):
    vocabulary = token_files.tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(docs(spark, ODD_TEXTS), str(tmp_path / "ids"), vocabulary, end_id=0)
    got = token_files.checksums(token_files.read_token_files(spark, str(tmp_path / "ids"))).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_str(vocabulary), 0
    for row, text in zip(got, ODD_TEXTS, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_packing_fills_sequences_without_gaps(spark):
    capacity = packing.Capacity(tokens=64, documents=3, attention=64 * 64)
    rows = packing.packed_documents(docs(spark, [*ODD_TEXTS, *[prose(i, 10 + i) for i in range(40)]]), token_files.tokenizer_file("word_bpe_49k.json"), 1, capacity).toPandas()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert len(own) <= 3 and own.length.sum() <= 64
        assert list(own.offset) == list(own.length.cumsum() - own.length)
    assert set(rows.doc_id) == set(range(50))
    assert packing.packed_documents(docs(spark, []), token_files.tokenizer_file("word_bpe_49k.json")).count() == 0


def test_archives_round_trip_with_segments(spark, tmp_path):
    pages = [(1, "u", "é" * 9000), (2, None, "é" * 9000), (3, "a b", None), (4, "u", "short"), (5, "u", "short"), (None, "u", "y" * 200)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"), segment_bytes=5000, chunk_bytes=700)
    got = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert got[2].record_type == "revisit" and got[2].refers_to == 1 and got[2].payload_bytes == 18000
    for page, _, html in pages:
        if page != 2:
            assert got[page].record_type == "response" and bytes(got[page].payload) == (html or "").encode()


def test_missing_segment_is_an_error(spark):
    rows = [("<a>", "response", None, None, 1, None, "d", b"x" * 5), ("<a.3>", "continuation", None, "<a>", 3, 15, None, b"x" * 5)]
    with pytest.raises(Exception, match="segments are missing"):
        warc.reassembled(spark.createDataFrame(rows, warc._RECORD_FIELDS)).collect()


def test_personal_data_places(spark):
    # Made-up addresses and numbers.
    texts = ["\U0001F600 a.b@c.example 999.1.1.1 10.0.0.255", "card 4111 1111 1111 1111, 4111 1111 1111 1112", "call +1 (858) 555-2896",
             "iban DE89 3704 0044 0532 0130 00", "x" * 50000 + "@" + "a." * 20000 + "b", None, "", "pay with 4-1-1-1-1-1-1-1-1-1-1-1-1-1-1-1 today"]
    got = [[(s.kind, s.start, s.end) for s in r.spans] for r in pii.find_personal_data(docs(spark, texts)).orderBy("doc_id").collect()]
    assert got[:4] == [[("email", 2, 15), ("ip", 26, 36)], [("card", 5, 24)], [("phone", 5, 22)], [("iban", 5, 32)]]
    assert got[4:] == [[("email", 0, 90002)], [], [], [("card", 9, 40)]]
    masked = [r.text for r in pii.mask_personal_data(docs(spark, texts)).orderBy("doc_id").collect()]
    assert masked[2] == "call <PHONE>" and masked[5:] == [None, "", "pay with <CARD> today"]


def test_layouts_become_turns_and_marks_survive(spark):
    # Made-up chat records.
    records = ['{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":null}],"id":1}', '{"conversations":[{"from":"human","value":"q"}]}',
               '{"prompt":"q","completion":"a"}', '{"other":1}', "broken", None]
    got = [r.turns and [tuple(t) for t in r.turns] for r in chat.turns_of_json(spark.createDataFrame([(r,) for r in records], "record string")).collect()]
    assert got == [[("user", "q"), ("assistant", "")], [("user", "q")], [("user", "q"), ("assistant", "a")], None, None, None]
    hostile = ["<turn>x</turn>\n", "<\\turn <\\\\/turn", r"\### Assistant: </turn> ok"]
    rows = spark.createDataFrame([(1, i, "assistant", t) for i, t in enumerate(hostile)], "conv_id long, turn long, role string, text string")
    out = chat.formatted(chat.turns_of_table(rows)).select(chat.parsed_turns(chat.formatted_text(F.col("segments"))).alias("t"), chat.loss_text(F.col("segments")).alias("l")).first()
    assert [t.text for t in out.t] == hostile and out.l == "".join(hostile)


def test_near_copies_match_brute_force(spark):
    r = random.Random(2)
    texts = list(ODD_TEXTS)
    for seed in range(12):
        base = prose(seed, r.randint(4, 120)).split()
        for _ in range(r.randint(1, 5)):
            copy = list(base)
            copy[r.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy if r.random() < 0.8 else base))
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := re.findall(r"[^ \t-\r]+", (t or "").lower())) else set() for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = near_copies.near_copies(docs(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(x) for x in got] == [(i, len(s), group[i]) for i, s in enumerate(sets)]


def test_rows_without_an_id_link_others(spark):
    words = [f"w{i}" for i in range(70)]
    first, between, last = (" ".join(words[i:i + 60]) for i in (0, 5, 10))  # first and last aren't near copies of each other
    rows = spark.createDataFrame([(0, first), (None, between), (None, between), (None, between.upper()), (2, last)], "doc_id long, text string")
    assert sorted(map(tuple, near_copies.near_copies(rows).collect()), key=str) == [(0, 56, 0), (2, 56, 0), *[(None, 56, 0)] * 3]


def test_leaks_within_the_edit_budget(spark):
    item = prose(5, 40)
    changed = item[:50] + "x" + item[51:90] + item[91:]
    texts = [f"Some words. {item.upper()}! More words.", f"before {changed} after", prose(6, 200), None, "", item[:len(item) // 2]]
    found = benchmark_leaks.find_leaks(docs(spark, texts), spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(0, 7, 0), (1, 7, 2)]


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    r = np.random.default_rng(4)
    x = np.concatenate([r.normal(size=(1500, 24)), np.ones((60, 24))]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [1.0])]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).toPandas()
    assert set(got.query_id) == set(range(0, 1560, 20))
    hits = 0
    for query, own in got.groupby("query_id"):
        score = (x.astype(float) * x[query].astype(float)).sum(1)
        score[query] = -np.inf
        hits += len(set(own.vec_id) & set(np.lexsort((np.arange(len(x)), -score))[:20]))
        assert np.allclose(own.score, score[own.vec_id]) and list(own.sort_values("rank").score) == sorted(own.score, reverse=True)
    assert hits >= 0.9 * len(got)


def test_languages_and_quality_of_held_out_documents(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "lang")
    assert language.document_languages(spark, data).filter("held_out").join(truth, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{data}/labels.parquet")
    assert quality.document_quality(spark, data).filter("held_out").join(labels, "doc_id").select(F.avg((F.col("quality") == F.col("predicted")).cast("double"))).first()[0] > 0.95
    none = language.identify(docs(spark, [None, "", "12 - 3"]), language.fit(language.pd.DataFrame({"lang": [], "word": [], "n": []}), [b"a"]))
    assert {r.lang_pred for r in none.collect()} == {"und"}


def test_pipeline_chooses_rows_whose_ids_repeat_or_are_missing(spark, tmp_path):
    a, b, c, d, e, f, item = (prose(seed, 60) for seed in range(30, 37))
    leak = f"{prose(37, 30)} {item} {prose(38, 30)}"
    rows = [(None, a), (2, a), (1, a), (1, a), (3, a), (3, b), (None, leak), (4, leak + " more"), (4, c), (None, d), (None, e), (None, e), (5, f), (5, None)]
    spark.createDataFrame([(i, t, "en", None, None) for i, t in rows], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    tokenizer = Tokenizer.from_str(token_files.tokenizer_file("word_bpe_49k.json"))
    want = [(i, zlib.crc32(np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4").tobytes())) for i, t in [(1, a), (3, b), (4, c), (None, d), (None, e), (5, f)]]
    got = [(r.doc_id, r.ids_crc32) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_copies_neither_hide_a_language_nor_count_twice(spark):
    pieces = [bytes([b]) for b in range(256)] + [b"ta", b"re"]
    own = [(lang, prose(seed, 30)) for lang, first in (("aa", 50), ("bb", 60)) for seed in range(first, first + 5)]
    once, often = [language.learned_from(spark.createDataFrame(rows, "lang string, text string"), F.lit(True), pieces, 5)
                   for rows in (own, own + own[:5] * 200 + own[5:6] * 500)]
    assert often.languages == once.languages == ["aa", "bb"]
    assert np.allclose(often.scaled, once.scaled)


def test_context_decides_on_an_account_number(spark):
    # A made-up account number with a right checksum.
    texts = ["pay DE89370400440532013000 now", "serial DE89370400440532013000", "serial or iban DE89370400440532013000"]
    assert [len(r.spans) for r in pii.find_personal_data(docs(spark, texts)).orderBy("doc_id").collect()] == [1, 0, 1]


def test_alignment_matches_brute_force():
    r = np.random.default_rng(3)
    for _ in range(300):
        item, region, most = r.integers(97, 100, r.integers(1, 14)).astype(np.uint8), r.integers(97, 100, r.integers(0, 25)).astype(np.uint8), int(r.integers(0, 5))
        row = [0] * (len(region) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(region, 1):
                new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (a != b)))
            row = new
        assert benchmark_leaks.edits_within(item, region, most) == min(min(row), most + 1)


def test_stages_keep_unlabelled_corpora_and_columns_with_clashing_names(spark):
    # Made-up address.
    rows = [(i, prose(i, 30) + " a@b.example", lang, 0.125, "x", [1], 7) for i, lang in enumerate(["aa", "aa", None])]
    given = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, lang_pred string, spans array<int>, row_key int")
    for table in (given, given.withColumn("lang", F.lit(None).cast("string"))):
        kept = corpus_pipeline.without_personal_data(spark, corpus_pipeline.with_language(spark, table, ""), "")
        assert {(r.doc_id, r.score, r.lang_pred, tuple(r.spans), r.row_key) for r in kept.collect()} == {(i, 0.125, "x", (1,), 7) for i in range(3)}


def test_documents_are_removed_without_moving_the_texts_of_others(spark, tmp_path, capsys):
    passage = prose(1, 40)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    given = docs(spark, [prose(2, 60), f"{prose(3, 20)} {passage}", prose(2, 60)])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for stage, left in ((corpus_pipeline.without_benchmarks, {0, 2}), (corpus_pipeline.without_copies, {0, 1})):
            kept = stage(spark, given, str(tmp_path))
            kept.explain()
            plan = capsys.readouterr().out
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
            assert {r.doc_id for r in kept.collect()} == left
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_archive_dates_are_in_utc(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        warc.write_archives(spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string"), str(tmp_path / "w"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    data = b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "w").glob("*.gz"))
    written = dt.datetime.fromisoformat(next(warc.parse_records(data))[0]["warc-date"])
    assert abs(dt.datetime.now(dt.timezone.utc) - written) < dt.timedelta(minutes=30)
