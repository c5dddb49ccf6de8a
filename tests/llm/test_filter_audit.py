"""The filter audit against running every chain of filters row by row, on texts made up for the test."""

import random
import re
from itertools import permutations

from tessera.llm import filter_audit

SCHEMA = "doc_id long, source string, text string"


def made_up_docs(n=150):
    rng = random.Random(2)
    docs = []
    for k in range(n):
        words = [rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randrange(1, 4) for _ in range(rng.choice([3, 49, 50, 51, 60]))]
        text = rng.choice([" ", "\x0b", "\n "]).join(words) + rng.choice(["", "", " É$", " ABCDEFGHIJK"])
        docs.append((k, rng.choice(["a", "b", None, ""]), rng.choice([text, text, None, "", docs[0][2] if docs else text])))
    return docs


def failures(docs):
    found = {}
    for k, source, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found[k] = {letter for letter, fails in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": re.search(r"[#$%&*|]", text),
            "E": any(j < k and (other or "") == text for j, _, other in docs)}.items() if fails}
    return found


def test_masks_match_the_filters(spark):
    docs = made_up_docs()
    rows = filter_audit.failed_filters(spark.createDataFrame(docs, SCHEMA)).collect()
    found = {r["doc_id"]: {f for k, f in enumerate(filter_audit.FILTERS) if r["mask"] >> k & 1} for r in rows}
    assert found == failures(docs) and len(rows) == len(docs)


def test_counts_match_running_every_chain(spark):
    docs, fails = made_up_docs(), failures(made_up_docs())
    good, toxic = {k for k in fails if k % 3 == 0}, {k for k in fails if k % 5 == 0}
    masks = [(source or "", sum(1 << "ABCDE".index(f) for f in fails[k]), k in good, k in toxic or None) for k, source, _ in docs]
    rows = filter_audit.audit_orders(spark.createDataFrame(masks, "part string, mask int, good boolean, toxic boolean")).collect()
    expected, shapley = {}, {}
    for part in {"a", "b", ""}:
        own = {k for k, source, _ in docs if (source or "") == part}
        for order in permutations("ABCDE"):
            left = set(own)
            for step, f in enumerate(order, 1):
                gone = {k for k in left if f in fails[k]}
                redundant = sum(f in fails[k] for k in own - left)
                left -= gone
                expected[part, "".join(order), step] = (len(left), len(gone), redundant, sum(fails[k] == {f} for k in own),
                                                        len(gone & good), len(gone & toxic))
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
    assert len(rows) == len(expected) == 1800
    for r in rows:
        assert tuple(r)[3:9] == expected[tuple(r)[:3]]
        assert r["shapley"] == shapley[r["part"], r["filter_order"][r["step"] - 1]]


def test_fields_do_not_overflow():
    many = 3_000_000_000
    total = filter_audit.unpack(sum(filter_audit.packed_outcomes(mask) * many for mask in range(32)))
    assert total.sum(axis=1).tolist() == [31 * many] * 120


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert filter_audit.audit_orders(filter_audit.failed_filters(empty).selectExpr("*", "true good", "true toxic")).count() == 0
    odd = spark.createDataFrame([(None, None, None), (None, None, None), (1, "a", "x " * 200_000), (1, "a", "x " * 200_000)],
                                SCHEMA).selectExpr("*", "1 as mask", "2 as code", "3 as part")
    assert sorted((r["part"], r["mask"]) for r in filter_audit.failed_filters(odd).collect()) == [("", 1), ("", 1), ("a", 2), ("a", 2)]
