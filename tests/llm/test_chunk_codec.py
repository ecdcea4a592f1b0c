import hashlib
import os
import random

import numpy as np
import pytest
import tokenizers

from marquee.llm import chunk_codec as cc


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts():
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghijÉßñ漢'!?1 ") for _ in range(rng.randint(1, 9)))
    passages = [" ".join(word() for _ in range(900)) for _ in range(3)]
    texts = [word() + rng.choice(passages) + word() + "\n" + rng.choice(passages) for _ in range(40)]
    return texts + [None, "", " \t\n", "x" * 5000, "ΑΣ ΑΣΑ", "é ́a", "a\x85b c d\x1ce", "\x00 a",
                    "one<|endoftext|>two <|startoftext|>", "I'LL we're", "👩‍🚀 ١٢٣ ﬁ"]


def test_same_as_the_library(spark, vocabulary):
    library = tokenizers.Tokenizer.from_file(vocabulary)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    assert cc.shared_chunks(docs, vocabulary, "test")
    got = {r.doc_id: tuple(r)[1:] for r in cc.encode_and_decode(docs.repartition(4), vocabulary).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[i] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                          hashlib.sha256(decoded.encode()).hexdigest()), text
    assert cc.encode_and_decode(docs.limit(0), vocabulary).collect() == []


def test_case_is_kept_where_it_matters(vocabulary):
    codec, library = cc.Codec(vocabulary), tokenizers.Tokenizer.from_file(vocabulary)
    for text in ("The END, a Word. it's\tIT'S", "J\u030c and I\u0307", "<|ENDOFTEXT|> The", "ÉCOLE Straße"):
        data = np.frombuffer(text.encode(), np.uint8)
        ids = library.encode(text, add_special_tokens=False).ids
        assert cc.coded(codec, {}, [1], data, np.array([0, len(data)]))[0][2] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        cc.Codec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
