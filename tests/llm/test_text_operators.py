"""Operators on documents, held against plain Python on small made-up rows."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest

from cohortlens.llm import bpe, credentials, factorization, line_frequency, mixing, neardup, training_order
from cohortlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, score string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = [" ".join(f"w{(i * 7 + j * (i + 3)) % 997}" for j in range(80)) for i in range(30)]
#: Made up for the tests: nulls, empty and blank texts, a text without a space,
#: other scripts, repeats, and columns named like results.
ODD = [None, "", " \n\t ", "x" * 5000, "ΑΣ ΣΑΣ it's <|endoftext|> ½ 日本", "a b c a b c\na b c a b c\n\na b c a b c", "Same line\n" * 60]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, None, "k", "s") for i, t in enumerate(PROSE + ODD)]
    return spark.createDataFrame(rows + rows[:2] + [(None, PROSE[0], None, None, 1, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_line_rules_match_plain_counts(docs, empty):
    assert line_frequency.apply_line_rules(empty).count() == 0
    for r in line_frequency.apply_line_rules(docs).withColumnRenamed("text", "cleaned").join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        text = r.text or ""
        words, runs, covered, seen, repeats = WORD.findall(text), defaultdict(list), set(), set(), 0
        for i in range(len(words) - 2):
            runs[tuple(words[i : i + 3])].append(i)
        for at in runs.values():
            covered |= {i + k for i in at for k in range(3)} if len(at) > 1 else set()
        for line in text.split("\n"):
            repeats += bool(WORD.search(line)) and line in seen
            seen.add(line)
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), repeats, len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert r.cleaned == r.text


def test_lines_shared_by_a_host_are_removed(spark):
    body = [" ".join(f"v{i}x{j}" for j in range(60)) for i in range(6)]
    rows = [(i, f"  Read MORE \n{b}", "a") for i, b in enumerate(body)] + [(9, "read more\n" + "tail " + body[0][:20], "a"), (10, f"Read more\n{body[1]}", "b")]
    rows += [(20 + i, "only here " * 30, "a") for i in range(9)]
    out = {r.doc_id: r for r in line_frequency.apply_line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"), most_texts=5).collect()}
    assert all(out[i].text == body[i] and out[i].kept and out[i].n_shared_lines == 1 for i in range(6))
    assert out[10].text.startswith("Read more")
    # Copies of one text don't make its line furniture.
    assert out[20].n_shared_lines == 0


def test_lines_that_differ_in_numbers_or_spacing_are_shared(spark):
    body = [" ".join(f"v{i}x{j}" for j in range(60)) for i in range(8)]
    marks = ["Page 1 of 9", "page 2 of 9\r", "\tPage 3  of 9", "page\t4 of 9 \t", "PAGE 5 of \x0b 9", " page 6 of 9\x0c\r", "page 7 of 12", "page 10 of 12"]
    rows = [(i, f"{mark}\n{b}\r\n\r\nEnd {b[:9]}", "a") for i, (mark, b) in enumerate(zip(marks, body))]
    out = {r.doc_id: r for r in line_frequency.apply_line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"), most_texts=5).collect()}
    # What stays is left as it was.
    assert all(out[i].text == rows[i][1].split("\n", 1)[1] and out[i].n_shared_lines == 1 for i in range(8))


def test_shared_lines_are_judged_by_the_size_of_the_host(spark):
    notice, body = " ".join(f"notice{j}" for j in range(90)), lambda i: " ".join(f"v{i}x{j}" for j in range(60))
    rows = [(i, f"{body(i)}\n{notice}", "small") for i in range(12)] + [(20 + i, f"{body(i)}\nmenu", "tiny") for i in range(3)]
    # Of 2,400 texts, 110 have a short line and 110 a long one.
    rows += [(1000 + i, f"{body(i)}\n{'thank you' if i < 110 else notice if i < 220 else i * 'z'}", "large") for i in range(2400)]
    out = {r.doc_id: r for r in line_frequency.apply_line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(out[i].text == body(i) and out[i].n_shared_lines == 1 for i in range(12))
    assert all(out[20 + i].text == body(i) for i in range(3))
    assert all(out[1000 + i].n_shared_lines == (110 <= i < 220) for i in range(2400))


def test_encoding_equals_the_tokenizer_library(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    known.no_truncation(), known.no_padding()
    vocabulary = bpe.default_vocabulary()
    assert bpe.encode_documents(empty, vocabulary).count() == 0
    for r in bpe.encode_documents(docs, vocabulary).collect():
        ids = known.encode(r.text or "", add_special_tokens=False).ids
        assert list(memoryview(bytes(r.token_ids)).cast("I")) == ids
        assert r.decoded_text == known.decode(ids, skip_special_tokens=False)


def test_long_words_merge_as_short_ones():
    words = bpe.WordPieces(bpe.default_vocabulary())
    for text in ("thethethe", "aaaaabaaab", "information"):
        ids = [words.first[b] for b in text.encode()]
        assert words.merge_long([*ids]) == words.merge([*ids])


def test_sequences_hold_every_token_in_their_own_slot(docs, empty, tmp_path):
    vocabulary = bpe.default_vocabulary()
    assert training_order.write_in_order(empty, vocabulary).count() == 0
    index = training_order.write_in_order(docs, vocabulary, f"file://{tmp_path}/shards", length=64, per_shard=10).orderBy("slot").collect()
    assert [r.slot for r in index] == list(range(len(index)))
    read = Counter()
    for path in sorted({r.path for r in index}):
        shard = [r for r in index if r.path == path]
        found = list(training_order.read_from(path, 0, 64))
        assert len(found) == len(shard) and [r.byte_offset for r in shard] == [128 * i for i in range(len(shard))]
        assert (next(training_order.read_from(path, len(shard) - 1, 64)) == found[-1]).all()
        for r, tokens in zip(shard, found):
            read.update(tokens[: r.n_tokens].tolist())
    expected = Counter()
    for r in bpe.encode_documents(docs, vocabulary, decode=False).collect():
        expected.update([*memoryview(bytes(r.token_ids)).cast("I"), 49407])
    assert read == expected


@pytest.mark.parametrize("size", [1, 2, 3, 100, 4097])
def test_permutation_is_a_bijection(size):
    assert sorted(training_order.permuted(range(size), size, 5)) == list(range(size))


def test_credentials(spark, empty):
    # Credentials made up for the test.
    key, secret = "AKIA" + "Q7" * 8, "aB3/" * 10
    texts = [
        f'password = "hunter22" and Token:abc, then {"0f" * 12}', f"{key}\nkey {secret} at https://db.example.com/x", f"{key}\n\n{secret}",
        secret, f"secret=token:abcdefgh é {key}", None, "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r for r in credentials.find_credentials(docs, redact=True).collect()}
    kinds = {i: [s.kind for s in r.credential_spans] for i, r in out.items()}
    assert kinds == {0: ["assign", "hex"], 1: ["access", "linked_secret", "linked_endpoint"], 2: ["access", "linked_secret"], 3: [], 4: ["access"], 5: [], 6: []}
    assert texts[4][out[4].credential_spans[0].start :] == key
    assert out[1].text == "[removed]\nkey [removed] at [removed]" and out[5].text is None
    assert credentials.find_credentials(empty).count() == 0


def test_any_two_kinds_of_parts_link():
    # Credentials made up for the test.
    strong, weak, secret, url = "AKIA" + "Q7" * 8, "ASIA" + "Q7" * 8, "aB3/" * 10, "https://db.example.com/x"
    kinds = lambda text: [kind for _, _, kind in credentials.spans_of(text)]
    assert kinds(f"{secret} at {url}") == ["linked_secret", "linked_endpoint"]
    assert kinds(f"id {weak}\n\nAWS_SECRET_ACCESS_KEY={secret}") == ["linked_identifier", "linked_secret"]
    assert kinds(f"{url} {weak}") == ["linked_endpoint", "linked_identifier"]
    assert kinds(f"{weak} secret={secret}") == ["linked_identifier", "assign"]
    assert kinds(f"{strong}\r\n \r\n{secret}") == ["access", "linked_secret"]
    # Too far, in another scope, alone, or an address with a long path beside another one.
    for text in (f"{secret}{' far' * 101}{url}", f"{secret}\n\n\n{url}", weak, secret, url, f"{url} https://example.com/{'a1/' * 12}"):
        assert kinds(text) == []
    assert kinds(f"{'0f' * 20} {url}") == ["hex"]


def test_copies_follow_the_poisson_distribution(spark):
    import math

    import xxhash

    means = [0.3, 2.0, 16.0, 40.0]
    rates = spark.createDataFrame([(f"s{m}", m) for m in means], "source string, rate double")
    docs = spark.createDataFrame([(i, f"s{m}") for m in means for i in range(400)], "doc_id long, source string")
    counts = {(r.doc_id, r.source): r["count"] for r in mixing.mix(docs, rates, seed=3).groupBy("doc_id", "source").count().collect()}

    def copies(i: int, m: float) -> int:
        parts, n = max(1, math.ceil(m / 16)), 0
        for part in range(1, parts + 1):
            h = 42
            for value in (str(i).encode(), f"s{m}".encode(), (3).to_bytes(4, "little"), part.to_bytes(4, "little")):
                h = xxhash.xxh64_intdigest(value, h)
            u, k, p = (h >> 11) * 2.0**-53, 0, math.exp(-m / parts)
            total = p
            while total <= u:
                k += 1
                p *= m / parts / k
                total += p
            n += k
        return n

    for m in means:
        assert [counts.get((i, f"s{m}"), 0) for i in range(400)] == [copies(i, m) for i in range(400)]


def test_mix_reaches_target_weights(spark, empty):
    rows = [(i, f"text {i % 9} of some length", "big" if i % 3 else "small") for i in range(6000)] + [(7000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs, mixing.repetition_rates(docs, {"big": 1, "small": 3}))
    n = Counter(r.source for r in mixed.select("source").collect())
    assert abs(n["small"] / 4500 - 1) < 0.05 and abs(n["big"] / 1500 - 1) < 0.1 and None not in n
    assert sorted(mixed.select("doc_id").collect()) == sorted(mixing.mix(docs, mixing.repetition_rates(docs, {"big": 1, "small": 3})).select("doc_id").collect())
    times = Counter(Counter(r.doc_id for r in mixed.where("source = 'small'").select("doc_id").collect()).values())
    # Poisson with mean 2.25: 0.237 once, 0.267 twice.
    assert abs(times[1] / 2000 - 0.237) < 0.03 and abs(times[2] / 2000 - 0.267) < 0.03
    assert mixing.mix(empty, mixing.repetition_rates(empty)).count() == 0
    rare = spark.createDataFrame([(i, "x" * (2000 if i else 1), "many" if i else "one") for i in range(400)], "doc_id long, text string, source string")
    n_one = mixing.mix(rare, mixing.repetition_rates(rare, {"one": 0.001, "many": 1})).where("source = 'one'").count()
    assert abs(n_one - 400) < 100


def _groups(rows, percent):
    sets, parent = {}, {}
    for i, text in rows:
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        parent[i] = i

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_near_duplicates_match_all_pairs(spark, docs, empty):
    rows = [(i, t) for i, t in enumerate(PROSE + ODD)]
    for i in range(100):  # Copies of one text with up to nine words changed.
        words = PROSE[0].split()
        for k in range(i % 10):
            words[(k * 13 + i) % 80] = f"new{i}"
        rows.append((100 + i, " ".join(words)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for percent in (85, 80):
        out = neardup.near_duplicate_groups(table, similarity=percent, chunks=16)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in out.collect()} == _groups(rows, percent)
        assert out.where("kept <> (doc_id = component_id)").count() == 0
    assert neardup.near_duplicate_groups(docs).count() == docs.count()
    assert neardup.near_duplicate_groups(empty).count() == 0


def test_leaders_lose_no_link():
    import numpy as np

    table = np.random.default_rng(1).integers(0, 3, (60, 20))
    near = lambda n: [(i, j) for i in range(60) for j in range(i) if (table[i] != table[j]).sum() <= n]
    label = list(range(60))
    for i, j in neardup._around_leaders(table, 9):
        label = [label[i] if x == label[j] else x for x in label]
    assert near(9) and all(label[i] == label[j] for i, j in near(9))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, j) for j in range(101, 130)] + [(7, 7), (None, 3), (200, 129)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in [*range(100, 130), 200]}


def test_quality_model_on_held_out_texts(spark, docs, empty):
    bad = [" ".join(f"{w}$#" for w in t.split()) for t in PROSE]
    rows = [(i, t, "x", "y", 0, "k", "s") for i, t in enumerate([t for pair in zip(PROSE, bad) for t in pair] * 3)]
    labels = spark.createDataFrame([(r[0], 1 - r[0] % 2) for r in rows if r[0] < 120] + [(None, 1), (1, None)], "doc_id long, quality int")
    table = spark.createDataFrame(rows, SCHEMA)
    model = factorization.fit_quality(table, labels)
    scored = factorization.score_quality(table.where("doc_id >= 120"), model).collect()
    assert scored and all((r.score >= 0.3) == (r.doc_id % 2 == 0) for r in scored)
    assert factorization.score_quality(docs, model).where("score between 0 and 1").count() == docs.count()
    assert factorization.score_quality(empty, model).count() == 0
    with pytest.raises(ValueError):
        factorization.fit_quality(table, labels.where("quality = 1"))
    assert factorization.fit_quality(empty, labels) is None
    assert factorization.score_quality(table.limit(3), None).where("score = 0.5").count() == 3
