import os
import random

import numpy as np
import pytest

from cardsentry.llm.byte_merges import SPLIT_PATTERN, decode_ids, encode_texts, merge_long, rank_file, read_ranks, split_words


@pytest.fixture(scope="module")
def library():
    import tiktoken

    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_file()), special_tokens={})


#: Made-up texts with words that merge in unusual ways.
MORE_TEXTS = ["thethethe aaaaaaaaaa", "=" * 300, "漢字" * 200 + " end", "x\x85y   z 　w", "ab" * 5000]


def test_same_ids_as_the_library_and_a_round_trip(frame, odd_texts, library):
    texts = dict(odd_texts) | dict(enumerate(MORE_TEXTS, 100))
    docs = frame([*texts.items(), (5, texts[5])])
    rows = decode_ids(encode_texts(docs, rank_file()), rank_file()).collect()
    assert sorted(r.doc_id for r in rows) == sorted([*texts, 5])
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.n_tokens * 4 == len(row.ids) and bytes(row.decoded).decode() == text


def test_texts_stay_where_they_are(spark, frame, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        encode_texts(frame([(1, "some text"), (2, "more text")]), rank_file()).explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    steps = capsys.readouterr().out.split("\n\n")
    moved = [step for step in steps if ") Exchange\n" in step]
    assert moved and not [step for step in moved if "codes#" in step]


def test_no_documents(frame):
    assert encode_texts(frame([]), rank_file()).count() == 0


def test_long_words_merge_as_short_ones(library):
    ranks, letters = read_ranks(rank_file()), random.Random(5)
    for size in (1, 2, 3, 50, 400):
        word = "".join(letters.choice("aabcdethn") for _ in range(size))
        assert merge_long(word.encode(), ranks) == library.encode_ordinary(word)


def test_words_of_spaced_and_odd_texts():
    import pyarrow as pa
    import regex

    texts = ["one two, three", "a  b", "", " lead", "it's\nnew line"]
    order, sizes, codes, words = split_words(pa.array(texts), SPLIT_PATTERN)
    found = [words[c].as_py() for c in codes.tolist()]
    ends = np.cumsum(sizes)
    for row, size, end in zip(order, sizes, ends):
        assert found[end - size:end] == regex.findall(SPLIT_PATTERN, texts[row])


def test_default_file_lies_in_the_tokenizer_folder():
    assert os.path.dirname(rank_file()) == os.environ["TOKENIZER_DIR"].rstrip("/")
