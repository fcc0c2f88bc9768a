import itertools

import pytest

from corpus_pipeline import as_pieces
from vitrine.llm.pieces import Pieces, decode, default_model, encode

TEXTS = ["the onion  rings\n\nof Ouwhea", "", " ", None, "▁ literal", "wörld 🙂 ß\t.", "a" * 50, "x\n", " two  spaces ", "the onion  rings\n\nof Ouwhea"]


@pytest.fixture(scope="module")
def pieces():
    return Pieces.load(default_model())


def every_segmentation(pieces, text):
    """All segmentations of a short text by recursion, best first."""
    def go(rest):
        if not rest:
            yield 0.0, ()
        for j in range(1, len(rest) + 1):
            shown = rest[:j].replace("▁", "\0").replace(" ", "▁")
            if shown in pieces.ids:
                heads = [(pieces.ids[shown][1], (pieces.ids[shown][0],))]
            elif j == 1:
                data = rest[0].encode()
                heads = [(pieces.single_score * len(data), tuple(pieces.single[b] for b in data))]
            else:
                heads = []
            for (s, i), (t, k) in itertools.product(heads, go(rest[j:]) if heads else ()):
                yield s + t, i + k
    return sorted(go(" " + text), key=lambda x: -x[0])


def test_n_best_equals_all_segmentations(spark, pieces):
    texts = ["onion of", "ré a", "in\nthe", "▁a", "  b"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for row in encode(df, pieces, 4).collect():
        expected = every_segmentation(pieces, row.text)[:4]
        assert row.pieces == list(expected[0][1])
        got = [(row.score, tuple(row.pieces))]
        for other in row.others:
            ids = list(row.pieces)
            for change in reversed(other.changes):
                ids[change["at"]:change["at"] + change["old"]] = change.pieces
            got.append((other.score, tuple(ids)))
        assert [s for s, _ in got] == pytest.approx([s for s, _ in expected])
        every = {ids: s for s, ids in every_segmentation(pieces, row.text)}
        assert all(every[ids] == pytest.approx(s) for s, ids in got) and len({ids for _, ids in got}) == len(got)


def test_reads_back_exactly(spark, pieces):
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, score int")
    for out in (decode(encode(df, pieces, 2), pieces), encode(df, pieces, 2, read_back=True)):
        assert [r.decoded for r in sorted(out.collect(), key=lambda r: r.doc_id)] == TEXTS


def test_stage_keeps_alternatives_and_reads_back(spark):
    df = spark.createDataFrame([(1, "the onion rings"), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in as_pieces(spark, df, "").collect()}
    assert len(rows[1].others) == 2 and rows[1].n_pieces == len(rows[1].pieces)
    assert rows[1].exact and rows[2].exact


def test_empty_table(spark, pieces):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert decode(encode(df, pieces), pieces).count() == 0


def test_many_alternatives_of_a_long_text(spark, pieces):
    text = "the onion rings of another wonderful morning " * 40
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = encode(df, pieces, 10).first()
    scores = [row.score, *(other.score for other in row.others)]
    assert len(scores) == 10 and scores == sorted(scores, reverse=True)
