import os

import pytest
import sentencepiece

from marquee.llm import token_counts as tc

TEXTS = [None, "", " ", "  ", "a", " a", "a ", "a  b", "   a   b   ", "tab\tnew\nline", "x\n\n y", "▁a▁▁b", "a ▁ b",
         "<s> </s> <unk> <0x0A>", "naïve 漢字 👩‍🚀", "\x00 \x01", "w" * 500, "the end. " * 3000, "  a b"]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_same_as_the_library(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_bytes int")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in tc.count_tokens(docs.repartition(3), model).collect()}
    for i, text in enumerate(TEXTS):
        assert got[i] == (len((text or "").encode()), len(library.encode(text or ""))), repr(text)
    assert tc.count_tokens(docs.limit(0), model).collect() == []


def test_the_table_and_the_cache_limit_change_nothing(model, monkeypatch):
    monkeypatch.setattr(tc, "CACHE_WORDS", 1)
    texts = [t for t in TEXTS if t]
    plain = tc.Counter(model, {}).count(texts)
    counter = tc.Counter(model, {"a": 1, "the": 1})
    assert [counter.count([t])[0] for t in texts] == plain


def test_the_table_knows_the_frequent_words_of_all_documents(spark, model):
    # Twenty of 60,000 documents hold a word of their own, a thousand times each.
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", "if(id % 3000 = 0, trim(repeat(concat('w', id, ' '), 1000)), 'a b') AS text")
    assert set(tc.frequent_lengths(docs, model, 22)) == {"a", "b"} | {f"w{k}" for k in range(0, 60_000, 3000)}


def test_frequent_words_outlast_a_flood_of_rare_ones():
    found = [f"often x{k} y{k} often" for k in range(1000)]
    kept = tc.most_frequent(map(tc.pre_tokens, found), 10)
    assert len(kept) <= 10 and kept[0][0] == "often" and 2000 - 4000 / 10 <= kept[0][1] <= 2000


def test_lists_of_many_tasks_are_merged_step_by_step(spark, model, monkeypatch):
    monkeypatch.setattr(tc, "MERGED_LISTS", 2)
    docs = spark.range(900, numPartitions=9).selectExpr("id AS doc_id", "concat('all ', id % 3, ' only', id) AS text")
    assert set(tc.frequent_lengths(docs, model)) == {"all", "0", "1", "2"}
