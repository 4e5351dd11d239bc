"""Text operators against brute force on small made-up rows, odd ones included."""

import hashlib
import itertools
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from accountpulse.llm import mixing, packing, passages, private_data, quality, queries, sharding, shingles, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string, row string"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = [f"w{i}é" if i % 7 == 0 else f"word{i}" for i in range(60)]
    prose = [" ".join(rng.choices(words, k=rng.choice([3, 40, 90, 200]))) for _ in range(40)]
    near = prose[5].split()
    copies = [" ".join([*near[:i], "changed", *near[i + 1 :]]) for i in range(0, len(near), 9)]
    odd = ["", None, " \t\n ", "one", "two words", "ONE", "line a\nline a\nline b\n\n line a\n", "x " * 3000, "a b c\x85 d ### $|"]
    shared = prose[7] + " " + prose[8]
    return [*prose, *copies, *odd, prose[3], prose[3], "start " + shared, shared + " end", None]


@pytest.fixture
def docs(rows_of):
    """Repeated and null keys, clashing column names, null sources."""
    texts = _texts()
    rows = [(i, t, [None, "b", "a"][i % 3], "clash", "clash") for i, t in enumerate(texts)]
    return rows_of([*rows, (3, texts[3], "b", "x", "x"), (None, texts[4], "b", "x", "x")], SCHEMA).repartition(3)


@pytest.fixture
def empty(rows_of):
    return rows_of([], SCHEMA)


def _source(docs):
    return [(r["doc_id"], r["text"]) for r in docs.collect()]


def test_repetition_counts_match_brute_force(docs, empty):
    got = Counter(tuple(r)[:6] for r in quality.repetition_coverage(docs).collect())
    want = Counter()
    for doc_id, text in _source(docs):
        text = text or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if windows[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        want[doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)] += 1
    assert got == want
    assert quality.repetition_coverage(empty).count() == 0


def test_shards_are_gapless_and_equal(docs, empty):
    out = sharding.shuffle_shards(docs, 7, bucket_bytes=4000).collect()
    assert Counter((r["doc_id"], r["text"]) for r in out) == Counter(_source(docs))
    sizes = Counter(r["shard"] for r in out)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in out if r["shard"] == shard) == list(range(n))
    assert out[0]["size"] in ("clash", "x")
    assert sharding.shuffle_shards(empty, 7).count() == 0


def test_shards_are_written_with_their_texts(spark, docs, empty, tmp_path):
    docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    out = queries.document_shards(spark, f"{tmp_path}/some")
    written = spark.read.parquet(out.inputFiles()[0].split("/shard=")[0])
    assert Counter((r["doc_id"], r["text"]) for r in written.collect()) == Counter(_source(docs))
    for file in out.inputFiles():
        slots = [r["slot"] for r in spark.read.parquet(file).collect()]
        assert slots == list(range(len(slots)))
    got = Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in out.collect())
    assert got == Counter((d, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for d, t in _source(docs))
    empty.write.parquet(f"{tmp_path}/none/documents.parquet")
    assert queries.document_shards(spark, f"{tmp_path}/none").count() == 0


def test_mix_comes_near_its_targets_and_repeats_itself(spark, docs, empty, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKETS", 2)  # so that buckets run over several batches
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    out = mixing.mix_sources(docs).collect()
    assert len(out) == docs.count()
    assert Counter((r["doc_id"], r["copies"]) for r in out) == Counter(
        (r["doc_id"], r["copies"]) for r in mixing.mix_sources(docs.repartition(5)).collect()
    )
    total = sum(r["size"] for r in out)
    sources = {r["source"]: r for r in out}
    assert sum(r["target"] for r in sources.values()) == pytest.approx(1.5 * total)
    for name, r in sources.items():
        mine = [x for x in out if x["source"] == name]
        assert sum(x["size"] for x in mine) == r["source_size"]
        assert r["target"] <= 2 * r["source_size"] + 1e-6
        taken = sum(x["size"] * x["copies"] for x in mine)
        assert abs(taken - r["target"]) <= max(x["size"] for x in mine)
        assert all(0 <= x["copies"] <= 2 for x in mine)
    assert mixing.mix_sources(empty).count() == 0
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_similar_documents_match_brute_force(docs, empty):
    rows = _source(docs)
    sets = {}
    for doc_id, text in rows:
        words = WORD.findall((text or "").lower())
        grams = {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))}
        sets.setdefault(doc_id, grams)
    low = {d: d for d in sets if d is not None}
    for _ in low:
        for a, b in itertools.combinations(low, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low[a] = low[b] = min(low[a], low[b])
    for r in shingles.jaccard_components(docs).collect():
        assert r["n_shingles"] == len(sets[r["doc_id"]])
        assert r["component_id"] == low.get(r["doc_id"], 4), r
    assert shingles.jaccard_components(empty).count() == 0


def test_blocks_of_a_large_family_meet_each_other(spark, rows_of, monkeypatch):
    """Texts made up for the test: a chain in which only neighbours are similar, in blocks of three."""
    words = [f"w{i}" for i in range(500)]
    texts = [" ".join(words[5 * i : 5 * i + 150]) for i in range(40)] + [" ".join(words[::-1][:150])]
    frame = rows_of(list(enumerate(texts)), "doc_id long, text string")
    for name, value in {"BLOCK_DOCS": 3, "BROADCAST_MEMBERS": 0, "SLICE_COLUMNS": 50}.items():
        monkeypatch.setattr(shingles, name, value)
    got = {r["doc_id"]: r["component_id"] for r in shingles.jaccard_components(frame).collect()}
    assert got == {i: 0 for i in range(40)} | {40: 40}


def test_near_copies_go_by_row(spark, rows_of):
    words = [f"word{i}" for i in range(200)]
    text, near, other = " ".join(words), " ".join([*words, "end"]), " ".join(reversed(words))
    rows = [(1, text), (2, near), (2, other), (3, near), (4, None), (5, ""), (None, near), (None, near), (None, None), (1, text)]
    docs = rows_of([(d, t, "en", "a", 0) for d, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter([(1, text), (2, other), (4, None), (5, ""), (None, near), (None, near), (None, None)])


def test_repeated_strings_are_removed_exactly(docs, empty):
    length = 40
    texts = [(d, (t or "").encode()) for d, t in _source(docs)]
    seen = Counter(t[i : i + length] for _, t in texts for i in range(len(t) - length + 1))
    want = Counter()
    for doc_id, data in texts:
        gone = {j for i in range(len(data) - length + 1) if seen[data[i : i + length]] > 1 for j in range(i, i + length)}
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        runs = sum(i - 1 not in gone for i in gone)
        want[doc_id, len(data), len(gone), runs, hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(tuple(r)[:5] for r in passages.remove_repeats(docs, length).collect()) == want
    assert passages.remove_repeats(empty).count() == 0


def test_packed_pieces_rebuild_every_document(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, capacity = Tokenizer.from_file(path), 64
    rows = packing.pack_sequences(docs, path, capacity).collect()
    want = Counter()
    for doc_id, text in _source(docs):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        at = [0] * bool(len(ids) % capacity) + list(range(len(ids) % capacity, len(ids), capacity))
        for k, (a, b) in enumerate(zip(at, [*at[1:], len(ids)], strict=True)):
            want[doc_id, k, a, b - a, zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[a:b]))] += 1
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == want
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= capacity
    assert len(filled) <= 1.05 * sum(filled.values()) / capacity + 2
    assert packing.pack_sequences(empty, path).count() == 0


def test_toxicity_learns_words_from_labels(rows_of):
    """The insult is made up for the test."""
    rng = random.Random(1)
    words = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(600):
        text = rng.choices(words, k=60)
        if i % 4 == 0:
            text[rng.randrange(60)] = "Blockhead"
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    made = rows_of(rows, "key long, text string, toxic int")
    labels = made.where("key < 400").selectExpr("key", "toxic AS label")
    model = toxicity.fit_toxicity(made.select("key", "text"), labels)
    out = toxicity.score_toxicity(made.where("key >= 400"), model).collect()
    assert sum((r["score"] >= 0.5) == bool(r["toxic"]) for r in out) >= 0.95 * len(out)
    odd = rows_of([(None, None, "a"), (1, "", "b")], "key long, text string, score string")
    assert [type(r["score"]) for r in toxicity.score_toxicity(odd, model).collect()] == [float, float]


def test_personal_data_spans(rows_of):
    """Addresses and numbers are made up for the test."""
    texts = [
        "Write to jo.doe@mail.example.com or 10.0.0.255, not 10.0.0.256.",
        "Card 4539 1488 0343 6467 is valid, 4539 1488 0343 6468 is not.",
        "Call +1 (020) 555-7713 now",
        None,
        "",
        "1" * 5000 + ".1.1.1",
    ]
    rows = private_data.find_private_data(rows_of(list(enumerate(texts)), "doc_id long, text string"), masked=True)
    got = {r["doc_id"]: r for r in rows.collect()}
    assert got[0]["spans"] == "email:9:32,ip:36:46" and got[0]["n_ip"] == 1
    assert got[1]["spans"].split(",")[0] == "card:5:24" and got[1]["n_card"] == 1
    assert got[2]["spans"] == "phone:5:22" and got[2]["masked"] == "Call <phone> now"
    assert got[3]["base_sha256"] == hashlib.sha256(b"").hexdigest() and got[3]["masked"] is None
    assert got[5]["spans"] == ""


def test_base_spans_match_plain_patterns():
    """Random texts of the signs that the patterns know, so that matches touch and overlap."""
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    rng, seen = random.Random(3), Counter()
    for signs in ["a1@.-", "a@@._% b", "12.. 3", "0123456789- ", "+12345 ().-", "a1.@+ 2-_é\n"] * 1500:
        text = "".join(rng.choices(signs, k=60))
        want = [
            (m.start(), m.end(), k)
            for k, kind in enumerate(private_data.KINDS)
            for m in re.finditer(plain[kind], text)
            if kind == "email" or private_data._holds(kind, m[0])
        ]
        assert private_data.base_spans(text) == sorted(want, key=lambda s: (s[0], s[2])), text
        seen.update(k for _, _, k in want)
    assert min(seen[k] for k in range(4)) > 20


@pytest.mark.parametrize("run", ["7", "a", "a.", "1.", "@a", "1 "])
def test_long_runs_take_linear_time(run):
    began = time.process_time()
    private_data.base_spans("@ " + run * 500_000)
    assert time.process_time() - began < 5


def test_similar_mentions_share_a_label():
    """A repeated address without its ending takes the label of the full one."""
    full = "Mail anna.smith77@shop.example.com please. "
    model = private_data.train(iter([full + "Again: ANNA.SMITH77@SHOP.EXAMPLE.COM " + "plain text 12 here "] * 50))
    text = full + "Or anna.smith77@shop for short, in 12 days"
    added = private_data.infer(text, private_data.base_spans(text), model)
    assert [text[a:b] for a, b, _ in added] == ["anna.smith77@shop"]
    assert private_data.infer("nothing 12 here", [], model) == []


def test_shape_alone_tells_a_phone_number():
    """Numbers are made up for the test."""
    seen = [f"Call +1 ({200 + i}) 555-{1000 + i} now, {i} of 4539148803436{i:03}" for i in range(100)]
    model = private_data.train(iter(seen))
    for text in ("Ask for Jo at (555) 987-6543 today", "Ask at desk 12 555 987-6543 today"):
        masked = private_data._masked(text, private_data.infer(text, private_data.base_spans(text), model))
        assert "987" not in masked and "6543" not in masked and "<phone>" in masked
    for other in ("It took 12 days", "Order 4539148803436468 is late", "Part ab12345x, again ab12345x"):
        assert private_data.infer(other, private_data.base_spans(other), model) == []


def test_numbers_in_groups_link_to_their_repeats():
    """Numbers are made up for the test."""
    model = private_data.train(iter([f"Row {i} of {i * 7} has x{i}y" for i in range(50)]))
    for text, repeats in {
        "Call +44 20 7946 0018 now. Or 020 7946 0018 from here": ["020 7946 0018"],
        "Call +44 20 7946 0018 now. Desk 12 020 7946 0018 9 to 5": ["020 7946 0018"],
        "Card 4539148803436467, read as 12 4539 1488 0343 6467 1": ["4539 1488 0343 6467"],
        "Card 4539 1488 0343 6467, ending in 8803436467": ["8803436467"],
    }.items():
        added = private_data.infer(text, private_data.base_spans(text), model)
        assert [text[a:b] for a, b, _ in added] == repeats


def test_sets_that_only_share_a_part_are_not_possible_links():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 400, dtype=np.uint64)
    # A tenth, a half and all of the base set replaced; 100 * 360 / 440 is 81 percent.
    sets = [np.sort(np.append(base[k:], rng.integers(0, 2**63, k, dtype=np.uint64))) for k in (0, 40, 200, 400, 40)]
    bits = shingles.parities(np.concatenate(sets), np.arange(6) * 400).view(np.uint64)
    one, other = shingles.possible_links(np.zeros(5, np.int64), np.full(5, 400), bits, 0.8)
    assert {frozenset(p) for p in zip(one.tolist(), other.tolist(), strict=True)} == {frozenset((0, 1)), frozenset((0, 4))}
    one, other = shingles.possible_links(np.arange(5), np.full(5, 400), bits, 0.8)
    assert not len(one)


def test_possible_links_are_fewer_than_rows():
    """Sets of one part: the first is unlike all others, which are nearly equal to each other in two groups."""
    rng = np.random.default_rng(5)
    alone, *bases = rng.integers(0, 2**63, (3, 400), dtype=np.uint64)
    sets = [alone] + [np.append(bases[i % 2][1:], rng.integers(0, 2**63, 1, dtype=np.uint64)) for i in range(60)]
    bits = shingles.parities(np.concatenate([np.sort(s) for s in sets]), np.arange(62) * 400)
    one, other = shingles.possible_links(np.zeros(61, np.int64), np.full(61, 400), bits.view(np.uint64), 0.85)
    assert dict(zip(one.tolist(), other.tolist(), strict=True)) == {i: 2 - i % 2 for i in range(3, 61)}
    assert len(one) == 58
    # Two parts with the same sets, cut into batches at odd places: each set is linked once.
    rows = {"part": [7] * 61 + [8] * 61, "id": [*range(61)] * 2, "size": [400] * 122, "bits": [b.tobytes() for b in bits] * 2}
    found = pa.Table.from_batches(shingles._near(iter(pa.table(rows).to_batches(max_chunksize=50)), 0.85))
    assert sorted(zip(*found.to_pydict().values(), strict=True)) == [(i, 2 - i % 2) for i in range(3, 61)]
