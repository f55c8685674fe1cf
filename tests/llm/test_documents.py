"""Every text operator against a brute-force version or an exact round trip, on small rows made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from basketlens.llm import (
    decontamination, licenses, packing, personal_data, quality, repeated_bytes, repeated_words, simhash, token_counts)

SCHEMA = "doc_id long, text string, score double, row_key string"
VOCABULARY = [f"Word{i}" for i in range(400)] + ["été", "ß.", "don't", "3.5", "<|endoftext|>", "日本"]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


@pytest.fixture(scope="module")
def rows():
    """Random texts with shared passages, near and exact copies, and odd rows."""
    rng = random.Random(4)
    words = lambda n: " ".join(rng.choices(VOCABULARY, k=n))
    passages = [words(n) for n in (50, 51, 70, 130)]
    texts = [f"{words(rng.randint(0, 80))} {rng.choice(passages)} {words(rng.randint(0, 80))}" for _ in range(60)]
    texts += [texts[3], texts[3] + " tail", "", None, "  \n\t ", "one", "na " * 900, words(9000), "x" * 30_000]
    return [(i, t, None, "extra") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark, rows):
    """A repeated row, a repeated id, and null ids."""
    return spark.createDataFrame([rows[0], rows[0], (0, "other text", None, None), (None, rows[0][1], None, None),
                                  (None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ids_of(tokenizer_file, rows):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t, *_ in rows}


def test_token_counts_equal_the_tokenizers(docs, odd, empty, rows, tokenizer_file):
    want = {i: (len((t or "").encode()), len(ids)) for (i, t, *_), ids in zip(rows, ids_of(tokenizer_file, rows).values())}
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, tokenizer_file).collect()}
    assert got == want
    assert token_counts.count_tokens(odd, tokenizer_file).count() == 5
    assert token_counts.count_tokens(empty, tokenizer_file).count() == 0


def test_packing_round_trip(docs, odd, empty, rows, tokenizer_file):
    ids = ids_of(tokenizer_file, rows)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, tokenizer_file, size=256, with_ids=True).collect():
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, found in pieces.items():
        found.sort(key=lambda r: r.start)
        assert [x for r in found for x in r.ids] == ids[doc_id] + [packing.END_ID]
        assert [r.start for r in found] == np.cumsum([0, *(r.length for r in found[:-1])]).tolist()
    assert set(pieces) == set(ids)
    padding = total = 0
    for found in sequences.values():
        found.sort(key=lambda r: r.offset)
        length = sum(r.length for r in found)
        assert [r.offset for r in found] == np.cumsum([0, *(r.length for r in found[:-1])]).tolist() and length <= 256
        padding += 256 - length if length & (length - 1) else 0
        total += length
    assert padding < 0.1 * total
    assert {r.doc_id for r in packing.pack_documents(odd, tokenizer_file).collect()} == {0, None}
    assert packing.pack_documents(empty, tokenizer_file).count() == 0


def simhash_by_definition(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(values: dict[int, int], bits: int) -> dict[int, int]:
    label = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_fingerprint_groups(docs, odd, empty, rows):
    want = {i: simhash_by_definition(t) for i, t, *_ in rows}
    got = {r.doc_id: r for r in simhash.simhash_groups(docs).collect()}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == want
    assert {i: r.component_id for i, r in got.items()} == smallest_reachable(want, 3)
    assert Counter(r.component_id for r in simhash.simhash_groups(odd).collect())[0] >= 3
    assert simhash.simhash_groups(empty).count() == 0
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(smallest_reachable(want, 3).values()))
    assert simhash.keep_one_per_group(empty).count() == 0


def test_one_document_of_each_group_stays(spark):
    long = [" ".join(f"{a}{i}" for i in range(60)) for a in "abc"]
    rows = [(3, long[0]), (5, long[0]), (5, long[1]), (5, long[1]), (None, long[1]), (None, long[2]), (None, long[2]),
            (7, None), (8, "")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, fingerprint int").repartition(3)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id or 0, r.text or "") for r in kept.collect())) == [(0, long[2]), (3, long[0]), (5, long[1]), (7, "")]


def test_links_between_close_fingerprints(spark):
    rng = random.Random(8)
    values = set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        values |= {centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 5))}) for _ in range(12)}
    values = dict(enumerate(sorted(values)))
    number = {np.uint64(v).view(np.int64).item(): i for i, v in values.items()}
    links = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in number], "fingerprint long")).collect()
    label = {i: i for i in values}
    for _ in values:
        for r in links:
            a, b = number[r.a], number[r.b]
            label[a] = label[b] = min(label[a], label[b])
    assert label == smallest_reachable(values, 3)


def test_repeated_words(docs, odd, empty, rows):
    split = {i: (t or "").encode().split() for i, t, *_ in rows}
    first: dict[tuple, int] = {}
    for i, words in split.items():
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k:k + 50]), i)
    got = {r.doc_id: r for r in repeated_words.remove_repeated_words(docs).collect()}
    assert set(got) == set(split)
    for i, words in split.items():
        gone = {k + j for k in range(len(words) - 49) if first[tuple(words[k:k + 50])] < i for j in range(50)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (
            len(words), len(gone), hashlib.sha256(kept).hexdigest())
    assert {r.n_removed for r in repeated_words.remove_repeated_words(odd).collect()} == {0}
    assert repeated_words.remove_repeated_words(empty).count() == 0


def test_repeated_bytes(docs, odd, empty, rows):
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    times = Counter(t[k:k + 400] for t in texts.values() for k in range(len(t) - 399))
    got = {r.doc_id: r for r in repeated_bytes.remove_repeated_bytes(docs).collect()}
    assert set(got) == set(texts)
    for i, text in texts.items():
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 399):
            if times[text[k:k + 400]] > 1:
                gone[k:k + 400] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == (
            len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    assert repeated_bytes.remove_repeated_bytes(odd).count() == 5
    assert repeated_bytes.remove_repeated_bytes(empty).count() == 0


def test_license_expressions():
    known = licenses.evaluate(" MIT OR (Apache-2.0 WITH LLVM-exception AND GPL-3.0-only)")
    assert known == licenses.Expression(("mit", "apache-2", "gpl-3"), True)
    assert not licenses.evaluate("(MIT OR ISC) AND GPL-3.0-only").allowed
    assert licenses.evaluate("MIT OR ISC AND GPL-3.0-only").allowed
    assert licenses.evaluate("((") is None


@pytest.mark.parametrize("identifier, label", [
    ("MIT", "mit"), ("Apache-2.0", "apache-2"), ("BSD-2-Clause", "bsd-2-clause"), ("BSD-3-Clause", "bsd-3-clause"),
    ("CC0-1.0", "cc0"), ("ISC", "isc"), ("MPL-2.0", "mpl"), ("Unlicense", "unlicense")])
def test_allowed_identifiers(identifier, label):
    assert licenses.evaluate(identifier) == licenses.Expression((label,), True)


def test_other_identifiers():
    known = {"GPL-2.0-or-later": "gpl-2", "GPL-3.0+": "gpl-3", "LGPL-2.1-only": "lgpl", "CC-BY-NC-4.0": "cc-by-nc",
             "CC-BY-NC-SA-4.0": "cc-by-nc-sa-4.0", "Apache-1.1": "apache-1.1"}
    assert {name: licenses.evaluate(name) for name in known} == {
        name: licenses.Expression((label,), False) for name, label in known.items()}


def test_license_columns_equal_a_plain_search(spark, tmp_path):
    rng, words = random.Random(9), ["under", "the", "MIT", "license", "Apache", "version", "2", "cc", "by", "nc", "été", "x-y", ","]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 400))) for _ in range(300)] + [None, "", "under the mit license " * 20_000]
    texts = [t and t.replace("under the", "under the MIT license").replace("by nc", "cc/by-NC") for t in texts]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in licenses.document_licenses(spark, str(tmp_path)).collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, label) for phrase, label in licenses.NOTICES.items() for n in [len(phrase.split())]
                  for i in range(len(found) - n + 1) if found[i] == phrase.split()[0] and found[i:i + n] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(found), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_license_notices(spark, odd, empty):
    text = ("Released UNDER the MIT-License. // SPDX-License-Identifier: BSD-3-Clause OR GPL-2.0-only\n"
            "under the mit license; apache license, version 2.0")
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(p.label, p.word) for p in row.places] == [("mit", 1), ("mit", 16), ("apache-2", 20)]
    assert row.more_labels == ["bsd-3-clause", "bsd-3-clause", "gpl-2"] and row.allowed and 0 < row.score < 1
    assert {r.n_words for r in licenses.scan_licenses(odd).where("doc_id is null").collect()} >= {0}
    assert licenses.scan_licenses(empty).count() == 0


def test_every_license_tag_of_a_line_counts(spark):
    tag = "SPDX-License-Identifier:"
    texts = [f"{tag} MIT // {tag} GPL-3.0-only", f"{tag} MIT {tag} ISC OR GPL-2.0-only {tag}\n{tag} MPL-2.0 text\nBSD"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    first, second = licenses.scan_licenses(docs).orderBy("doc_id").collect()
    assert first.more_labels == ["mit", "gpl-3"] and not first.allowed and first.score == 1 - 0.5 ** 4
    assert second.expressions == ["MIT", "ISC OR GPL-2.0-only", "MPL-2.0 text"]


def test_quality_on_held_out_labels(spark, data_root, odd, empty):
    found = quality.document_quality(spark, f"{data_root}/sf0.1").where("held_out")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    right = [r.predicted == r.quality for r in found.join(labels, "doc_id").select("predicted", "quality").collect()]
    assert len(right) > 100 and np.mean(right) > 0.97
    model = quality.train(empty, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.score_documents(odd, model).count() == 5
    assert quality.keep_accepted(empty, model).count() == 0


def test_personal_data(spark, odd, empty):
    # Numbers and addresses are made up.
    made = [f"text {i} of 41{i:02}-1 by a{i}.b@mail{i}.example.com or +1 (2{i:02}) 555-01{i:02} at 10.0.{i}.7 "
            f"card {4000000000000000 + 7919 * i} end" for i in range(90)]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    params = personal_data.train(docs)
    rows = personal_data.find_personal_data(docs, params).collect()
    for row in rows:
        base = {(s.kind, made[row.doc_id][s.start:s.end]) for s in row.pattern_spans}
        assert {("email", f"a{row.doc_id}.b@mail{row.doc_id}.example.com"), ("ip", f"10.0.{row.doc_id}.7")} <= base
        assert set(row.pattern_spans) <= set(row.spans)
    # Most card numbers have a wrong check digit, so only the tagger finds them.
    assert np.mean([any(s.kind == "card" for s in r.spans) for r in rows]) > 0.9
    masked = personal_data.mask_personal_data(odd.union(docs.selectExpr("doc_id", "text", "null", "null")), params)
    texts = [r.text for r in masked.collect()]
    assert len(texts) == 95 and None in texts and not any(re.search("example.com|555-01", t or "") for t in texts)
    assert personal_data.find_personal_data(empty, params).count() == 0


def test_addresses_with_long_names_in_other_notations(spark):
    # Addresses are made up.
    made = [f"text {i} goes to a{i}.b@mail{i}.example.com for more of it" for i in range(90)]
    params = personal_data.train(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"))
    names = ["christopher.robinson", "maximiliana.konstantinidou", "an.exceptionally.long.name.that.no.window.of.text.can.hold.whole"]
    addresses = [name + at + "mail.example.com" for name in names for at in (" @ ", "(@)", " @")]
    docs = spark.createDataFrame([(i, f"text goes to {a} for more of it") for i, a in enumerate(addresses)],
                                 "doc_id long, text string")
    masked = personal_data.mask_personal_data(docs, params).collect()
    assert [r.text for r in masked] == ["text goes to [EMAIL] for more of it"] * len(addresses)


def test_decontamination(spark, docs, odd, empty):
    rng = random.Random(2)
    letters = lambda n: "".join(rng.choices("abcdefghij klmnop", k=n))
    items = [(i, " ".join(letters(n).split())) for i, n in enumerate((90, 200, 400))] + [(9, None), (None, "x"), (10, "short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    edited = items[1][1][:60] + "Q" + items[1][1][61:150] + items[1][1][152:]
    leaked = spark.createDataFrame([(1, f"{letters(500)}\n{items[0][1].upper()} {letters(9)}"), (2, letters(70) + edited),
                                    (3, letters(3000))], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_passages(leaked, benchmark).collect()} == {(1, 0), (2, 1)}
    assert [r.doc_id for r in decontamination.drop_contaminated(leaked, benchmark).collect()] == [3]
    assert decontamination.find_passages(docs.union(odd), benchmark).count() == 0
    assert decontamination.find_passages(leaked, empty.selectExpr("doc_id as item_id", "text")).count() == 0


def test_quotes_of_a_part_of_a_benchmark_item(spark):
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnop", k=n))
    item = letters(233)
    parts = [(22, 170), *((start, start + 55) for start in range(0, 179, 7))]
    quoted = spark.createDataFrame([(i, letters(300) + item[a:b] + letters(200)) for i, (a, b) in enumerate(parts)]
                                   + [(-1, letters(3000))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_passages(quoted, benchmark).collect()}
    assert set(found) == set(range(len(parts))) and all(r.edits == 0 for r in found.values())
    assert [r.doc_id for r in decontamination.drop_contaminated(quoted, benchmark).collect()] == [-1]


def test_large_benchmarks_are_searched_in_parts(spark):
    rng = random.Random(6)
    items = [(i, "".join(rng.choices("abcdefghijklmnop", k=150))) for i in range(12)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([*items, (12, items[0][1] + items[7][1]), (13, "clean " * 40)], "doc_id long, text string")
    found = decontamination.find_passages(docs, benchmark, most_chars=400).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [*((i, i) for i in range(12)), (12, 0), (12, 7)]
    assert sorted(found) == sorted(decontamination.find_passages(docs, benchmark).collect())
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, benchmark, most_chars=400).collect()] == [13]


def test_windows_are_equal_only_if_both_hashes_are(spark):
    rows = [(7, 1, 1), (7, 1, 2), (7, 2, 0), (8, 1, 3), (8, 1, 3)]  # made up: hash, other_hash, doc_id
    windows = spark.createDataFrame(rows, "hash long, other_hash long, doc_id long")
    assert [tuple(r) for r in repeated_words.shared_keys(windows, "hash", "other_hash").collect()] == [(7, 1, 1)]
