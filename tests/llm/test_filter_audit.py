"""The filter audit against running every order of the filters document by document."""

import re
from collections import defaultdict
from itertools import permutations

from retailstar.llm import filter_audit

#: Texts that fail single filters, several and none.
PLAIN = " ".join(f"word{i}" for i in range(250))
TEXTS = [None, "", " \n\t", PLAIN, PLAIN, PLAIN.upper(), PLAIN + " #", "la " * 300, "LA $ " * 300, "short", "short",
         "a\x0bb\x0cc" * 80, PLAIN + "  x", "É" * 60 + PLAIN, "x" * 30_000, PLAIN.replace("word1", "W")]


def test_every_order_matches_brute_force(folder, spark):
    docs = [(i, text, [None, "", "web", "books"][i * 7 % 4], "clash") for i, text in enumerate(TEXTS * 3)]
    docs += [docs[3], docs[9], docs[9]]  # repeated rows
    labels = [(i, i % 2, i % 3 and 1) for i in range(0, 40)] + [(3, None, None), (99, 1, 1)]
    source = folder(documents=(docs, "doc_id long, text string, source string, mask string"),
                    labels=(labels, "doc_id long, quality int, toxic int"))

    known, first, parts = {i: (q == 1, t == 1) for i, q, t in labels if q is not None}, {}, defaultdict(list)
    for i, text, *_ in docs:
        first[text or ""] = min(first.get(text or "", i), i)
    for i, text, part, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": first[text] < i}
        parts[part or ""].append(({k for k, v in fails.items() if v}, *known.get(i, (False, False))))
    want, share = {}, defaultdict(int)
    for part, rows in parts.items():
        for order in permutations("ABCDE"):
            for step, name in enumerate(order):
                gone = set(order[:step])
                here = [r for r in rows if name in r[0] and not r[0] & gone]
                share[part, name] += len(here)
                want[part, "".join(order), step + 1] = [
                    sum(not r[0] & (gone | {name}) for r in rows), len(here), sum(name in r[0] for r in rows) - len(here),
                    sum(r[0] == {name} for r in rows), sum(r[1] for r in here), sum(r[2] for r in here)]
    got = {tuple(r[:3]): list(r[3:]) for r in filter_audit.document_filter_audit(spark, source).collect()}
    assert got == {k: v + [share[k[0], k[1][k[2] - 1]]] for k, v in want.items()}


def test_weights_are_those_of_the_shapley_value():
    # The empty set removes nothing and needs no weight.
    assert filter_audit.shapley_weights(2) == [0, 1, -1, 1]
    assert filter_audit.shapley_weights(3) == [0, 2, -1, 1, -1, 1, -2, 2]
    assert sum(w for s, w in enumerate(filter_audit.shapley_weights(5)) if s & 1) == 120


def test_no_documents_give_no_rows(folder, spark):
    source = folder(documents=([], "doc_id long, text string, source string"), labels=([], "doc_id long, quality int, toxic int"))
    assert filter_audit.document_filter_audit(spark, source).count() == 0
