"""Where texts are cut into chunks, and that shared passages always share one."""

import random

from tessera.llm import line_chunks

SCHEMA = "doc_id long, text string"


def made_up_lines(seed, n, most=12):
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(500)}" for _ in range(rng.randrange(0, most))) for _ in range(n)]


def chunks(spark, texts):
    """The chunks of each text, as tuples of lines."""
    rows = line_chunks.with_chunks(line_chunks._text_lines(spark.createDataFrame(list(enumerate(texts)), SCHEMA))).collect()
    return {r["doc_id"]: [tuple(r["lines"][c["run"] // 64:c["run"] // 64 + c["run"] % 64]) for c in r["chunks"]] for r in rows}


def test_an_inserted_line_moves_no_boundary_further_on(spark):
    lines = made_up_lines(1, 200)
    found = chunks(spark, ["\n".join(lines), "\n".join([*lines[:100], "an inserted line of words", *lines[100:]])])
    assert len(found[0]) > 20
    near = {line for line in lines[60:140]}
    assert [c for c in found[0] if not near & set(c)] == [c for c in found[1] if not near & set(c)]


def test_texts_that_share_a_passage_share_a_chunk(spark):
    texts, shared = [], []
    for k in range(40):
        passage = made_up_lines(100 + k, 30, random.Random(k).choice([3, 12, 60]))
        while sum(max(1, len(x.split(" "))) for x in passage[1:]) >= line_chunks.LEAST_WORDS:
            passage = passage[1:]
        shared.append(passage)
        texts += ["\n".join([*made_up_lines(200 + 2 * k + side, 8), *passage, *made_up_lines(300 + 2 * k + side, 8)]) for side in (0, 1)]
    found = chunks(spark, texts)
    assert all(set(found[2 * k]) & set(found[2 * k + 1]) for k in range(40))


def test_equal_codes_of_different_texts_are_no_repeat(spark):
    docs = spark.createDataFrame([(1, "a b " * 30), (2, "a c " * 30), (3, "a c " * 30)], SCHEMA)
    assert line_chunks.repeated_chunks(docs).count() == 1
    assert line_chunks.repeated_chunks(docs.where("doc_id < 3")).count() == 0
