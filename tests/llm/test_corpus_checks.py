"""Dataset manifest, language identification and token alignment against plain Python."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortlens.llm import alignment, jobs, language, merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string, kept string"
#: Invented for the tests.
WORDS = {"aa": ["banu", "bano", "tiba", "noba"], "bb": ["wexi", "xewi", "ixwe", "wiwe"], "cc": ["ñoño", "çuñé", "éñu", "ñéç"]}
ODD = [None, "", " \n ", "123 $$", "é" * 3000, "▁ <s> <|endoftext|> it's", "日本語 Text\t\x00\x1f  ok", "ABC", "ABC", "a" + " " * 600 + "b\n" * 3]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(700):
        lang = "aabbcc"[2 * (i % 3) :][:2]
        source = None if i % 50 == 0 else "hot" if i % 4 else f"é{i % 20}" if i % 8 else f"S{i % 40}"
        rows.append((i, " ".join(rng.choice(WORDS[lang], 1 + i % 30)).capitalize(), lang, source, i if i % 9 else None, "r", "k"))
    rows += [(1000 + i, t, None, "odd", None, None, None) for i, t in enumerate(ODD)] + [(None, "no Id", "aa", "odd", 1, None, None), rows[3], rows[3]]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/none/documents.parquet")
    return path, rows


def _h(*values):
    text = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    return hashlib.sha256(text.encode()).hexdigest()


def _climb(nodes):
    """Root, and for every node the siblings level by level, by plain recursion."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
    root, above = _climb([merkle.parent(r) for r in runs])
    return root, [[(r[:k], r[k + 1 :]), *above[j]] for j, r in enumerate(runs) for k in range(len(r))]


def test_proofs_match_a_plain_tree(spark, folder):
    trees = defaultdict(list)
    for i, text, lang, source, n, *_ in folder[1]:
        trees[source].append((-1 if i is None else i, _h(i, source, lang, n, text), i, text, lang, n))
    names = sorted(trees, key=lambda s: b"" if s is None else b"=" + s.encode())
    built = {s: _climb([x[1] for x in sorted(trees[s], key=lambda x: x[:2])]) for s in names}
    root, tops = _climb([built[s][0] for s in names])
    want = Counter()
    for s, top in zip(names, tops):
        for (_, leaf, i, text, lang, n), path in zip(sorted(trees[s], key=lambda x: x[:2]), built[s][1]):
            node = leaf if i is None or zlib.crc32(str(i).encode()) % 5 else _h(i, s, lang, n, text and "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
            for before, after in path + top:
                node = merkle.parent([*before, node, *after])
            proof = hashlib.sha256("".join("".join(b + a) for b, a in path + top).encode()).hexdigest()
            want[i, leaf, built[s][0], root, proof, node, node == root] += 1
    assert len(trees["hot"]) > merkle.STRETCH and {True, False} == {k[-1] for k in want}
    assert Counter(map(tuple, jobs.document_proofs(spark, folder[0]).collect())) == want
    assert jobs.document_proofs(spark, folder[0] + "/none").count() == 0


@pytest.mark.parametrize("n", [1, 2, 16, 17, 33, 255, 256])
def test_log_is_in_postorder(n):
    leaves, levels = [str(i) for i in range(n)], merkle.height(n)
    log, level = merkle.append_log(leaves, levels), leaves
    for k in range(levels + 1):
        assert [log[merkle.log_place(k, i, n)] for i in range(len(level))] == level
        level = [merkle.parent(level[i : i + 16]) for i in range(0, len(level), 16)]
    assert len(log) == merkle.log_place(levels, 0, n) + 1


def test_languages_of_held_out_texts(spark, folder):
    out = jobs.document_languages(spark, folder[0]).collect()
    assert len(out) == len(folder[1])
    truth = {i: (lang, text) for i, text, lang, *_ in folder[1]}
    for r in out:
        lang, text = truth[r.doc_id]
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1
        if lang and r.doc_id is not None:
            assert r.lang_pred == lang and r.score > 0.5
        elif not any(c.isalpha() for c in text or ""):
            assert (r.lang_pred, r.score) == ("und", 0)
        else:
            assert r.lang_pred in WORDS
    assert jobs.document_languages(spark, folder[0] + "/none").count() == 0


def test_filters_answer_for_every_language():
    rng = np.random.default_rng(2)
    known = [rng.integers(0, 2**63, 3000).astype(np.uint64) for _ in range(11)]
    shared = known[0][:100]
    known[9][:100] = shared
    found = language.build_filters([f"l{i}" for i in range(11)], enumerate(known), 3000)

    def having(grams):
        masks = np.bitwise_and.reduce([found.slices[at] for at in language.places(grams, len(found.slices))])
        return found.bits(masks)

    assert all(having(k)[:, i].all() for i, k in enumerate(known))
    assert having(shared)[:, [0, 9]].all() and abs(having(known[0]).mean(axis=0)[1:9] - found.mistaken[1:9]).max() < 0.01


def test_alignment_matches_all_pairs(spark, folder):
    import sentencepiece
    from tokenizers import Tokenizer

    place = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(f"{place}/byte_bpe_50k.json")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{place}/piece_bpe_32k.model")
    letters = {x: i for i, x in enumerate(alignment.byte_letters())}

    def spans(tokens):
        at, out = 0, []
        for i, raw in tokens:
            out.append((i, at, at + len(raw)))
            at += len(raw)
        return out

    rows, counts = [], Counter()
    for i, text, *_ in folder[1]:
        a = [(t, bytes(letters[x] for x in a_side.id_to_token(t))) for t in a_side.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(t, bytes([int(p[3:5], 16)]) if b_side.is_byte(t) else p.replace("▁", " ").encode()) for t in b_side.encode(text) for p in [b_side.id_to_piece(t)]] if text else []
        if text and not b"".join(x[1] for x in a) == b"".join(x[1] for x in b) == (" " + text).encode():
            a = b = []
        a, b = spans(a), spans(b)
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        counts.update(links)
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        of = lambda side, lo, hi: ",".join(str(t) for t, start, end in side if lo < end <= hi)
        groups = ";".join(f"{of(a, lo, hi)}|{of(b, lo, hi)}" for lo, hi in zip([0, *cuts], cuts))
        rows.append((i, len(a), len(b), len(cuts), links, hashlib.sha256(groups.encode()).hexdigest() if groups else ""))
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = Counter((i, na, nb, ng, len(k), sum(counts[x] == most[x[1]] for x in k), sum(counts[x] for x in k), h) for i, na, nb, ng, k, h in rows)
    assert Counter(map(tuple, jobs.token_alignment(spark, folder[0]).collect())) == want
    assert jobs.token_alignment(spark, folder[0] + "/none").count() == 0


def test_rare_links_count_like_common_ones(spark, folder, monkeypatch):
    whole = Counter(map(tuple, jobs.token_alignment(spark, folder[0]).collect()))
    monkeypatch.setattr(alignment, "COMMON", 0.05)
    assert Counter(map(tuple, jobs.token_alignment(spark, folder[0]).collect())) == whole
