"""Quality rules, token counts and piece encoding against plain Python, round trips and a library's encoder."""

import random

import pytest
from pyspark.sql import functions as F

from signalyard.llm import piece_encoding, quality_rules, token_counts
from signalyard.llm.vocabulary import load_vocabulary

from . import brute

ODD = [None, "", " ", "\n\n", "a", "a b c d e a b c d e", "x\ny\nx\n \n \nz", "one two three four five six " * 40,
       "tab\tand\x0bmore\x0c here\r\n", "no break  space", "▁ mark ▁▁ é日本\U0001f600 \x00\x01", " lead  double  ",
       "a" * 5000, "#*$%&|<> " * 30, "the of and " * 3000, "w " * 3 + "v"]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def odd(spark):
    """Texts made up for the tests, each with repeated rows, null keys and column names the operators use themselves."""
    rows = [(i if i % 5 else None, t, "x", 7) for i, t in enumerate(ODD)] + [(1, "", "x", 7), (1, "", "x", 7)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, words string, `key` int")


def test_measures_equal_brute_force(odd, spark, sf0001):
    for df in (odd, spark.read.parquet(f"{sf0001}/documents.parquet")):
        columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
        for row in quality_rules.judged(df).select("row.text", *columns).collect():
            assert tuple(row)[1:] == brute.quality(row.text), row.text


def test_verdicts(spark):
    prose = "the cat sat on a mat and it was then that they saw how far the old road went over hills".split()
    texts = {"clean": " ".join(prose), "short": "too short", "shout": " ".join(w.upper() + "!!" for w in prose),
             "symbols": " ".join(w + "%%%" for w in prose), "stutter": " ".join(w + " " + w + " " + w for w in prose),
             "loop": "again and again we say " * 9}
    df = spark.createDataFrame(list(texts.items()), "name string, text string")
    kept = {r.name for r in quality_rules.judged(df).where("kept").select("row.name").collect()}
    assert kept == {"clean"}


def test_stop_words_are_judged_by_language(spark):
    """Long texts made up for the test: clean ones stay in any language and case, word salad in a listed one goes."""
    english = " ".join(f"the road of number{i} led to town{i}" for i in range(12))
    polish = " ".join(f"droga numer{i} prowadziła przez miasto{i} nad rzeką{i}" for i in range(12))
    russian = " ".join(f"дорога{i} вела через город{i} вдоль реки{i}" for i in range(12))
    salad = " ".join(f"word{i} thing{i}" for i in range(40))
    rows = [("english", english, "en"), ("capitals", english.upper(), "en-GB"), ("polish", polish, "pl"),
            ("russian", russian, "ru"), ("unknown", russian, None), ("salad", salad, "en")]
    df = spark.createDataFrame(rows, "name string, text string, lang string")
    kept = {r.name for r in quality_rules.judged(df).where("kept").select("row.name").collect()}
    assert kept == {"english", "capitals", "polish", "russian", "unknown"}


def test_token_counts_equal_greedy_matching(odd, spark, sf0001, vocabulary):
    pieces = set(vocabulary.pieces)
    few = {" a", "a", "ab", "abc", "bcd", "cde", " abcdx", "x", " ", "é"}
    machine = token_counts.Automaton(tuple(few))
    choose = random.Random(5)
    for _ in range(3000):
        word = "".join(choose.choice("abcdexé日") for _ in range(choose.randint(1, 12)))
        cost = {c for p in few for c in p}
        assert machine[word] == brute.longest_match(word, few), (word, cost)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for df in (odd.select("doc_id", "text"), docs.select("doc_id", "text")):
        want = sorted((r.doc_id or -1, sum(brute.longest_match(w, pieces) for w in (r.text or "").split()))
                      for r in df.collect())
        got = token_counts.count_tokens(df, vocabulary).collect()
        assert sorted((r.doc_id or -1, r.n_tokens) for r in got) == want


def test_round_trip_and_chunks(odd, spark, sf0001, vocabulary):
    """Chunked and whole texts decode exactly and reach the same best score (pieces may differ where scores tie)."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").where("doc_id < 25").unionByName(
        odd.select("doc_id", "text"))
    score = dict(zip(vocabulary.ids, vocabulary.scores, strict=True))
    want = sorted((r.doc_id or -1, r.text or "", r.text is None) for r in docs.collect())
    ids = {}
    for chunk in (24, 1000, piece_encoding.CHUNK_CHARS):
        encoded = piece_encoding.encode(docs, vocabulary, chunk_chars=chunk)
        got = piece_encoding.decode(encoded, vocabulary).collect()
        assert sorted((r.doc_id or -1, r.text or "", r.text is None) for r in got) == want
        ids[chunk] = [total for _, total in sorted((r.text or "", sum(score.get(i, 0) for i in r.ids or ()))
                                                   for r in got)]
    assert ids[24] == pytest.approx(ids[piece_encoding.CHUNK_CHARS])
    assert ids[1000] == pytest.approx(ids[piece_encoding.CHUNK_CHARS])


def test_score_equals_the_librarys_unigram_encoder(spark, sf0001, vocabulary):
    sentencepiece = pytest.importorskip("sentencepiece")
    proto = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    from signalyard.llm.vocabulary import default_path

    model = proto.ModelProto()
    with open(default_path(), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1  # unigram
    for i, score in zip(vocabulary.ids, vocabulary.scores, strict=True):
        model.pieces[i].score = score
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    known = dict(zip(vocabulary.ids, vocabulary.scores, strict=True))
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").limit(40).collect()]
    ours = piece_encoding.Encoder(vocabulary)
    for text in texts:
        mine, theirs = ours.encode(text), library.encode(text)
        assert sum(known.get(i, 0) for i in mine) == pytest.approx(sum(known.get(i, 0) for i in theirs), abs=1e-2)


def test_empty_tables(spark, vocabulary):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert quality_rules.judged(empty).count() == 0
    assert token_counts.count_tokens(empty, vocabulary).count() == 0
    assert piece_encoding.decode(piece_encoding.encode(empty, vocabulary), vocabulary).where(F.lit(True)).count() == 0
