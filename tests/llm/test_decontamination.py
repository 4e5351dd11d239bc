"""Benchmark passages in documents against a search by plain word lists. All texts are made up for the test."""

import hashlib
import random
import re

from accountpulse.llm import decontamination
from accountpulse.llm.decontamination import benchmark_overlap, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(text, items, window):
    own = _words(text)
    hit, named = set(), set()
    for name, passage in items:
        test = _words(passage)
        size = min(window, len(test))
        wanted = {tuple(test[i : i + size]) for i in range(len(test) - size + 1)} if test else set()
        for i in range(len(own) - size + 1 if wanted else 0):
            if tuple(own[i : i + size]) in wanted:
                hit.update(range(i, i + size))
                named |= {str(name)} - {"None"}
    return len(own), len(hit), sorted(named)


def _case():
    draw = random.Random(5)
    make = lambda n, v: " ".join(draw.choice(v) for _ in range(n))
    few, many = ["a", "b", "É", "7"], [f"w{i}" for i in range(60)]
    items = [(i, make(draw.randint(1, 30), draw.choice([few, many]))) for i in range(25)]
    items += [(3, "one two three"), (None, "lost item here"), (40, ""), (41, None), (42, "..."), (9, items[4][1])]
    docs = [make(draw.randint(0, 90), draw.choice([few, many])) for _ in range(120)]
    docs += [f"{make(9, many)}, {items[k][1].upper()}! {make(5, many)}" for k in range(25)]
    docs += [None, "", "ONE-two\x00three", "lost item here", "one two", docs[0], "three one two", "x " * 30_000 + items[7][1]]
    return list(enumerate(docs)), items


def test_matches_plain_search_in_blocks_of_any_size(rows_of, monkeypatch):
    docs, items = _case()
    frame = rows_of(docs, "n_words int, text string").repartition(3)
    for block in (16 << 20, 700):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        got = {r["row"]["n_words"]: r for r in benchmark_overlap(frame, rows_of(items, "item_id int, text string"), window=6).collect()}
        assert len(got) == len(docs)
        for key, text in docs:
            r = got[key]
            assert (r["n_words"], r["n_hit"], r["items"]) == _plain(text, items, 6), text
            assert r["contaminated"] == (r["n_hit"] > 0) and r["n_hit"] == sum(s["end"] - s["start"] for s in r["spans"])


def test_clean_documents_keep_their_columns(rows_of):
    docs = rows_of([(1, "a b c d", "x"), (2, "q b c", "y"), (3, None, None)], "doc_id long, text string, items string")
    kept = drop_contaminated(docs, rows_of([(1, "B, C. D")], "item_id long, text string"))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 3]
    none = rows_of([], "item_id long, text string")
    assert drop_contaminated(docs, none).count() == 3 and drop_contaminated(docs.limit(0), none).count() == 0


def test_query_names_items_by_their_digest(spark, sf0001):
    from accountpulse.llm import queries

    rows = queries.contaminated_documents(spark, sf0001).collect()
    benchmark = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert len(rows) == len(texts) and any(r["contaminated"] for r in rows)
    for r in rows:
        words, hit, names = _plain(texts[r["doc_id"]], benchmark, 10)
        assert (r["n_words"], r["n_hit"], r["n_items"]) == (words, hit, len(names))
        assert r["items_sha256"] == hashlib.sha256(",".join(names).encode()).hexdigest()
