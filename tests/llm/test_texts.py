"""Operators on texts: exact round trips, brute force and held-out accuracy, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from coursemill.llm import chat, fingerprints, maxent, segmentation, word_counts
from coursemill.llm.languages import fit_languages, viterbi, with_languages
from coursemill.llm.maxent import scored_texts
from coursemill.llm.mixture import mixture_plan, repeated_rows, source_targets, with_repeats
from coursemill.llm.quality import fit_quality, with_quality
from coursemill.llm.repeated_spans import without_repeated_passages
from coursemill.llm.segmentation import PieceTables, changed_rows, decode_tokens, encode_slice, with_tokens
from coursemill.llm.staging import staged
from coursemill.llm.words import text_slices

LONG = "word " * 30_000
ODD = [None, "", " \n\t", "one", "Éa 🙂 ▁x", "<s>[INST] a", LONG]


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    return spark.read.parquet(os.path.join(small_dir, "documents.parquet"))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")


def test_tokens_match_the_library_without_dropout_and_decode_exactly(model, documents):
    texts = [r.text for r in documents.select("text").collect()] + ["  a  b ", "a\nb\tc", "x" * 300]
    library, tables = sentencepiece.SentencePieceProcessor(model_proto=model), PieceTables(model)
    for dropout in (0.0, 0.3):
        for part in text_slices(pa.array(texts)):
            tokens, sizes = encode_slice(tables, part, np.arange(part.first, part.last), dropout, 1)
            assert decode_tokens(tables, tokens, sizes).to_pylist() == texts[part.first:part.last]
            if not dropout:
                assert tokens.tolist() == [t for x in library.encode(texts[part.first:part.last]) for t in x]


def test_blocks_of_words_are_written_in_small_row_groups(spark, monkeypatch):
    monkeypatch.setattr(word_counts, "BLOCK_BYTES", 1)  # a block for each text
    docs = spark.createDataFrame([(i, f"word {i}", True) for i in range(12)], "doc_id long, text string, counted boolean").coalesce(1)
    build = word_counts.word_blocks(docs, lambda text, words: np.zeros(len(words.hash), np.int64))
    blocks = staged(build, "blocks", word_counts.GROUP_ROWS)
    groups = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in blocks.inputFiles()]
    sizes = [m.row_group(i).num_rows for m in groups for i in range(m.num_row_groups)]
    assert sum(sizes) == build.count() and max(sizes) <= word_counts.GROUP_ROWS


def test_repeated_neighbours_are_encoded_once_with_the_same_tokens(spark, model):
    rows = [(1, "ab cd"), (1, "ab cd"), (1, "ab ce"), (2, "ab ce"), (2, "ab ce"), (3, ""), (3, None), (1, "ab cd")]
    ids, texts = np.array([r[0] for r in rows]), pa.array([r[1] or "" for r in rows], pa.large_string())
    assert changed_rows(ids, texts).tolist() == [True, False, True, True, False, True, False, True]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    alone = [with_tokens(spark.createDataFrame([r], docs.schema), model, 0.3).first().tokens for r in rows]
    assert [r.tokens for r in with_tokens(docs, model, 0.3).collect()] == alone


def test_tokens_of_odd_texts_replace_a_clashing_column(spark, model):
    rows = with_tokens(frame(spark, ODD), model).collect()
    assert all(r.lossless for r in rows) and rows[0].tokens == [] and rows[1].tokens == []
    assert with_tokens(frame(spark, []), model).collect() == []


def test_seeds_change_the_segmentation_and_reruns_do_not(spark, model):
    docs = frame(spark, ["The international organisation of standardisation"])
    found = [with_tokens(docs, model, 0.3, seed).first().tokens for seed in (1, 1, 2, 3)]
    assert found[0] == found[1] and len({tuple(f) for f in found}) > 1


def test_every_occurrence_of_a_word_has_its_own_draws(model, monkeypatch):
    tables = PieceTables(model)
    part = next(text_slices(pa.array(["internationalisation"] * 2000 + ["The organisation of organisations"])))
    tokens, sizes = encode_slice(tables, part, np.arange(2001), 0.1, 1)
    assert len({tuple(t) for t in np.split(tokens, np.cumsum(sizes)[:-1])}) > 20
    monkeypatch.setattr(segmentation, "_with_drops", lambda keys, *_: np.arange(len(keys)))  # no shared merges
    alone = encode_slice(tables, part, np.arange(2001), 0.1, 1)
    assert np.array_equal(tokens, alone[0]) and np.array_equal(sizes, alone[1])


def test_shares_of_all_choices_add_up_to_one():
    logits = np.random.default_rng(0).normal(0, 30, (50, maxent.CLASSES)).astype(np.float32)
    shares = [np.exp(maxent._log_shares(logits, np.full(50, choice))) for choice in range(maxent.CLASSES)]
    assert np.allclose(np.sum(shares, 0), 1, atol=1e-5) and (np.argmax(shares, 0) == logits.argmax(1)).all()


def test_languages_of_held_out_documents_and_odd_texts(spark, documents):
    fitted = fit_languages(documents.filter("doc_id % 2 = 0"))
    held = with_languages(documents.filter("doc_id % 2 = 1"), fitted)
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = with_languages(frame(spark, ODD), fitted).collect()
    assert [r.lang_pred == "und" for r in odd] == [True, True, True, False, False, False, False]
    assert with_languages(frame(spark, ["a b"]), fit_languages(documents.limit(0))).first().lang_pred == "und"


def test_documents_without_any_label_stay(spark):
    docs = frame(spark, [None, "", "12 !", "Some words", "\u4e2d\u6587"]).withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [3, 4]


def test_spans_of_mixed_text(spark, documents):
    fitted = fit_languages(documents)
    texts = {r.lang: r.text[:600] for r in documents.filter("length(text) > 1000").dropDuplicates(["lang"]).collect()}
    row = with_languages(frame(spark, [texts["en"] + " " + texts["de"]]), fitted).first()
    assert [s.lang for s in row.lang_spans] == ["en", "de"]
    assert abs(row.lang_spans[1].start - 601) < 60


def test_viterbi_against_all_paths():
    rng = np.random.default_rng(3)
    for _ in range(20):
        scores = rng.normal(size=(5, 3))
        paths = np.stack(np.meshgrid(*[range(3)] * 5), -1).reshape(-1, 5)
        value = scores[np.arange(5), paths].sum(1) - 1.5 * (np.diff(paths) != 0).sum(1)
        assert viterbi(scores, np.array([0, 5]), 1.5).tolist() == paths[value.argmax()].tolist()


def test_quality_of_held_out_documents(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    fitted = fit_quality(docs.filter("doc_id % 2 = 0"), "quality")
    held = with_quality(docs.filter("doc_id % 2 = 1"), fitted)
    assert held.agg(F.avg(((F.col("quality_score") > 0.5).cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.97
    assert all(0 <= r.quality_score <= 1 for r in with_quality(frame(spark, ODD), fitted).collect())


def test_repeated_passages_go_and_the_rest_stays(spark):
    rng = random.Random(5)
    sentence = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(9)).capitalize() + "."
    passage = " ".join(sentence() for _ in range(6))
    texts = [" ".join([sentence(), passage, sentence()]), "no end " + passage + "\n" + sentence(), sentence(), *ODD]
    rows = {r.doc_id: r for r in without_repeated_passages(frame(spark, texts)).collect()}
    assert rows[0].text == texts[0] and rows[0].removed_spans == []
    assert rows[1].text == texts[1].replace(passage + "\n", "")
    span = rows[1].removed_spans[0]
    assert texts[1][span.start:span.end] == passage + "\n"
    assert [rows[i].text for i in range(2, len(texts))] == texts[2:]
    clashing = frame(spark, texts).withColumns({"_id": F.lit("mine"), "_runs": F.lit("mine"), "row": F.lit("mine"), "removed_spans": F.lit("old")})
    again = {r.doc_id: r for r in without_repeated_passages(clashing).collect()}
    assert all(again[i].text == rows[i].text and again[i].removed_spans == rows[i].removed_spans and again[i]._runs == again[i].row == "mine" for i in rows)
    assert without_repeated_passages(frame(spark, [])).collect() == []


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_keep_columns_of_any_name_and_take_empty_tables(spark, documents, small_dir, stage):
    names = ["_id", "_runs", "row", "copy", "target", "lang_pred", "lang_score", "removed_spans", "repeats", "component_id", "formatted"]
    docs = documents.limit(40).withColumns({n: F.lit("mine") for n in names})
    out = stage(spark, docs, small_dir)
    if stage is not corpus_pipeline.training_tokens:
        assert out.columns == docs.columns
        assert {tuple(r) for r in out.select(names).distinct().collect()} == {("mine",) * len(names)}
    assert stage(spark, docs.limit(0), small_dir).collect() == []


def test_mixture_meets_its_targets(spark):
    sizes = spark.range(4000).selectExpr("id as doc_id", "nullif(id % 4, 3) as s", "id % 50 as size").selectExpr("doc_id", "cast(s as string) source", "size")
    plan = mixture_plan(sizes, lambda order: [5.0, 2.0, 1.0, 5.0], 1.5)
    rows = with_repeats(sizes, plan).groupBy("source").agg(F.sum(F.expr("size * repeats")).alias("taken"), F.first("target").alias("target"), F.max("repeats").alias("most")).collect()
    assert len(rows) == 4 and all(abs(r.taken - r.target) <= 25 and r.most <= 2 for r in rows)
    assert mixture_plan(sizes.limit(0), lambda order: [], 1.5).count() == 0
    clashing = sizes.withColumns({"target": F.lit("mine"), "copy": F.lit("mine"), "full": F.lit("mine")})
    mixed = repeated_rows(clashing, plan)
    assert mixed.columns == clashing.columns and mixed.agg(F.sum("size"), F.max("target"), F.max("full")).first() == (sum(r.taken for r in rows), "mine", "mine")
    shuffles = re.findall(r"Exchange \w+", with_repeats(sizes, plan)._jdf.queryExecution().executedPlan().toString())
    assert all("hash" not in x and "range" not in x for x in shuffles)
    assert source_targets({"a": 10, "b": 100}, {"a": 1.0, "b": 1.0}, 100) == {"a": 20.0, "b": 80.0}


def test_fingerprints_estimate_and_merge(spark):
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(words[:2000]), " ".join(words[1000:]), "", "One two", " one  TWO"]
    sketches = frame(spark, texts).select("doc_id", fingerprints.sketch(F.col("text")).alias("s"))
    s = {r.doc_id: r.s for r in sketches.collect()}
    pair = spark.createDataFrame([(s[0], s[1])], "a array<long>, b array<long>").select(
        fingerprints.resemblance(F.col("a"), F.col("b")), fingerprints.containment(F.col("a"), F.col("b")),
        fingerprints.distinct_shingles(F.col("a")), fingerprints.from_string(fingerprints.as_string(F.col("a")))).first()
    assert abs(pair[0] - 1 / 3) < 0.15 and abs(pair[1] - 0.5) < 0.2 and abs(pair[2] / 2000 - 1) < 0.3 and pair[3] == s[0]
    assert s[2] == [] and s[3] == s[4] and len(s[3]) == 1


def test_edited_fingerprints_follow_ids_over_ranges(spark):
    docs = spark.createDataFrame([(i * i, f"{i} " * (i % 7)) for i in range(40)] + [(5000, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs, 7).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    order = sorted(texts)
    for now, after in zip(order, order[1:] + order[:1]):
        half = len(texts[now]) // 2
        edited = texts[now][:len(texts[now]) - half] + texts[after][:half]
        assert rows[now].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert fingerprints.edited_fingerprints(docs.limit(0), 3).collect() == []


def test_likelihoods_count_exactly(spark, documents):
    docs = documents.select("doc_id", "text").limit(60).unionByName(spark.createDataFrame([(-1, None), (-2, "neverseen")], "doc_id long, text string"))
    texts = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")) + [None] for r in docs.collect()}
    held = {i for i in texts if i % 3 == 0 or i == -2}
    counts = Counter(w for i, t in texts.items() if i not in held for w in t)
    total = sum(counts.values())
    rows = scored_texts(docs, F.col("doc_id").isin(sorted(held))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        logs = [np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in texts[r.doc_id]]
        assert (r.n_tokens, r.train_tokens, r.n_known) == (len(logs), total, sum(counts[w] > 0 for w in texts[r.doc_id]))
        assert r.base_score == pytest.approx(sum(logs)) and r.score < 0


def test_word_model_learns_from_every_text(spark, monkeypatch):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["red", "green", "blue"], k=3)) for _ in range(5000)]
    docs = spark.createDataFrame([(i, t, i % 5 > 0) for i, t in enumerate(texts)], "doc_id long, text string, counted boolean")
    blocks, totals = maxent.staged_counts(docs, maxent.shared_codes)
    top = maxent.frequent_words(totals)
    counts = Counter(w for i, t in enumerate(texts) if i % 5 for w in t.split())
    assert [r.total for r in top] == sorted(counts.values(), reverse=True)
    frequent = np.sort(np.array([r.word for r in top], np.int64).view(np.uint64))
    coded_texts = maxent.coded_texts(blocks, frequent, 7)
    coded = coded_texts.collect()
    assert sorted(i for r in coded for i in r.learn_ids) == [i for i in range(5000) if i % 5]
    learned = []
    monkeypatch.setattr(maxent, "_classes", lambda pairs: learned.append(pairs.sum()) or (np.arange(256) // 16, np.arange(256) % 16))
    maxent.fit_word_model(coded_texts, rounds=1)
    assert learned == [4000 * 4 - sum(len(r.learn_ids) > 0 for r in coded)]  # every pair of neighbours in each part


def test_cached_ranges_do_not_change_the_updates(monkeypatch):
    codes = np.random.default_rng(8).integers(0, 40, 3000).astype(np.uint8)
    codes[-1] = 0
    classes = np.arange(maxent.CODES)
    first = np.zeros((1 << maxent.TABLE_BITS, maxent.CLASSES), np.float32)
    second = np.zeros((*first.shape, maxent.MEMBERS), np.float32)
    model = maxent.WordModel(classes // maxent.MEMBERS, classes % maxent.MEMBERS, first, second)
    found = []
    for size in (64, 1 << 20):
        monkeypatch.setattr(maxent, "CACHED", size)
        found.append(maxent._updated(model, (first, second), codes, 1)[0])
    assert found[0].to_member.any() and all((a == b).all() for a, b in zip(*found))


def test_scores_are_class_times_member_times_share():
    rng = np.random.default_rng(8)
    order = rng.permutation(maxent.CODES)
    model = maxent.WordModel(order // maxent.MEMBERS, order % maxent.MEMBERS, rng.normal(size=(1 << maxent.TABLE_BITS, maxent.CLASSES)).astype(np.float32),
                             rng.normal(size=(1 << maxent.TABLE_BITS, maxent.CLASSES, maxent.MEMBERS)).astype(np.float32))
    shares = rng.uniform(0, 3, maxent.CODES)
    texts = [[5, 5, 200, 7, 9, 0], [0], [31, 0]]
    found = maxent._text_scores(model, shares, np.array([c for t in texts for c in t], np.uint8))
    for text, score in zip(texts, found):
        want = 0.0
        for features, code in zip(maxent._features(np.array(text), np.array([0, len(text)])).T, text):
            of_class = np.exp(sum(model.to_class[f].astype(float) for f in features))
            of_member = np.exp(sum(model.to_member[f, model.class_of[code]].astype(float) for f in features))
            want += np.log10(of_class[model.class_of[code]] / of_class.sum() * of_member[model.member_of[code]] / of_member.sum()) - shares[code]
        assert score == pytest.approx(want, rel=1e-4)


def test_likelihoods_of_nothing_and_of_a_long_text(spark):
    docs = spark.createDataFrame([(1, LONG), (2, None)], "doc_id long, text string")
    assert {r.doc_id: r.n_tokens for r in scored_texts(docs, F.lit(False)).collect()} == {1: 30_001, 2: 1}
    assert scored_texts(docs.limit(0), F.lit(False)).collect() == []


@pytest.mark.parametrize("text", ["", "</s>[INST] ok [/INST]", "<\\s> <\\\\s> <|im_end|>\n", "plain"])  # made up
def test_chat_texts_survive_the_template(text):
    turns = [("user", text), ("assistant", text), ("odd\n\\role", text)]
    formatted, spans = chat.format_turns(turns)
    assert chat.read_turns(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == [text]


def test_chats_with_missing_fields_clashing_columns_and_no_rows(spark):
    record = '{"messages": [{"role": "user", "content": "ok"}, {"role": "assistant"}]}'  # made up
    rows = spark.createDataFrame([(record, "a", "b", "c")], "record string, formatted string, n_turns string, loss_spans string")
    found = chat.chat_digests(chat.formatted_chats(rows).withColumn("n_turns", F.lit("old")))
    assert found.first().n_turns == 2 and len(found.columns) == 5
    assert chat.chat_digests(chat.formatted_chats(rows.limit(0))).collect() == []


def test_chat_layouts_give_the_same_turns(spark):
    # made-up records
    records = ['{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a"}]}',
               '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"a"}]}',
               '{"response":"a","prompt":"q"}', '{"instruction":"q","input":"","output":"a"}', '{"other":1}', "no json", None]
    rows = chat.formatted_chats(spark.createDataFrame([(i, r) for i, r in enumerate(records)], "id long, record string")).collect()
    assert len({r.formatted for r in rows[:4]}) == 1 and rows[0].formatted
    assert [r.formatted for r in rows[4:]] == [None] * 3
