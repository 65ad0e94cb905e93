"""Page and vector operators, and the pipeline, on small rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortlens.llm import html_text, topk, warc

PAGE = (
    "<html><head><title>T</title><style>p{}</style></head><body><nav><a href='/'>Home</a><a>More</a></nav><div class='ad'>Buy now this</div>"
    "<article><h1>A &amp; B</h1><p>First <b>par</b>t\n of it.<p>Second one.<div class='newsletter'>Sign up here</div><p>End.</article>"
    "<section id='comments'><p>I like this a lot</p></section><footer>&copy; us</footer><script>var x='</p>';</script></body></html>"
)


def test_main_text(spark):
    plain = PAGE.replace("article>", "div>")
    rows = [(i, "u", h, "old") for i, h in enumerate([PAGE, None, "", "no tags at all", "<p", plain, PAGE])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    out = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    text = "A & B\n\nFirst part of it.\n\nSecond one.\n\nEnd."
    assert out == {0: text, 1: "", 2: "", 3: "no tags at all", 4: "<p", 5: text, 6: text}
    assert html_text.extract_text(pages.where("false")).count() == 0


def test_elements_around_the_content_are_no_asides():
    words, text = "<p>" + "Some words of the page. " * 9 + "</p>", ("Some words of the page. " * 9).strip()
    read = lambda page: html_text.main_text(f"<body><nav>Home</nav>{page}<div class='cookie-banner'>We use them</div></body>", {})
    for start, end in [("<div class='layout has-sidebar'>", "</div>"), ("<div class='no-sidebar'>", "</div>"), ("<form id='search'>", "</form>"), ("<div class='sidebar'>", "</div>")]:
        assert read(f"{start}<div class='menu'>More</div><article>{words}</article>{end}") == text
        assert read(f"{start}<div class='menu'>More</div>{words}{end}") == text
    for name in ("social-policy", "search-results"):
        assert read(f"<article>{words}<section class='{name}'>{words}</section></article>") == f"{text}\n\n{text}"
    # Long comments beside a short article stay out.
    assert read(f"<article>{words}</article><section class='comments'>{words * 3}</section>") == text


def test_whole_articles_are_kept():
    # Weights under which every tag is dear, as for tags that no learned page has.
    body, text = "<p>" + "Some words of the page. " * 9 + "</p>", ("Some words of the page. " * 9).strip()
    ends = {
        "<h2>See</h2><ul><li>a</li><li>b</li><li>c</li></ul>": "See\n\na\n\nb\n\nc",
        "<table><tr><td>1</td><td>2</td></tr><tr><td>3</td><td>4</td></tr></table>": "1 2\n\n3 4",
        "<p>Run <code>ls</code> or <kbd>x</kbd> <var>y</var></p>": "Run ls or x y",
        "<p><a title=don't>link</a></p>": "link",
        "<p><a title=\"a > b\" href='>'>link</a></p>": "link",
    }
    for holder in ("article", "main", "div id='text'"):
        for end, wanted in ends.items():
            page = f"<body><nav>Home</nav><{holder}><h1>Head</h1><p><time>May</time> <b>Ann</b></p>{body}{end}</{holder.split()[0]}><div>Other</div></body>"
            assert html_text.main_text(page, {}) == f"Head\n\nMay Ann\n\n{text}\n\n{wanted}"


def test_best_region_has_the_highest_sum():
    rng = np.random.default_rng(8)
    for n in [0, 1, 2, *range(3, 40)]:
        scores = rng.integers(-4, 4, n).tolist()
        start, end = html_text.best_region(scores)
        assert sum(scores[start:end]) == max([0, *(sum(scores[i:j]) for j in range(n + 1) for i in range(j))])


def test_pages_that_share_an_id_keep_their_payloads(spark, tmp_path):
    rows = [(3, "u", "A"), (7, "u", "A"), (7, "v", "B"), (7, "v", "B"), (None, "w", "A"), (9, None, "B")]
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"file://{tmp_path}/warc")
    found = sorted((str(r.page_id), r.url, bytes(r.payload).decode(), r.refers_to) for r in warc.read_archives(archives).collect())
    assert found == [("3", "u", "A", None), ("7", "u", "", 3), ("7", "v", "B", None), ("7", "v", "B", None), ("9", "", "", 7), ("None", "w", "A", None)]
    for r in archives.collect():
        for headers, body in warc.read_records(r.path):
            assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= headers.keys() and int(headers["Content-Length"]) == len(body)


def test_archives_round_trip(spark, tmp_path):
    rows = [(i, f"http://x/{i % 4}" if i % 3 else None, f"<p>page {i // 2}</p>" * 20 if i % 7 else None) for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("payload_digest", topk.F.lit(1))
    archives = warc.write_archives(pages, f"file://{tmp_path}/warc")
    found = {r.page_id: r for r in warc.read_archives(archives).collect()}
    first = {}
    for i, url, html in rows:
        payload = (html or "").encode()
        origin = first.setdefault(payload, i)
        r = found[i]
        assert (r.payload_digest, r.payload_bytes, r.url) == (warc.payload_digest(payload), len(payload), url or "")
        assert (r.record_type, r.refers_to, bytes(r.payload)) == (("response", None, payload) if origin == i else ("revisit", origin, b""))
    assert warc.read_archives(warc.write_archives(pages.where("false"))).count() == 0


def test_top_k_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATE_CELL", 70)
    monkeypatch.setattr(topk, "QUERY_CELL", 10)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 6) * (50 if i % 11 == 0 else 1)]) for i in range(300)]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")]), (1003, [float("inf")]), (None, [1.0]), (1004, [0.0] * 6)]
    vectors = topk.whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    got = {}
    for r in topk.exact_top_k(vectors.where("id % 20 = 0"), vectors, 7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    whole = {i: np.floor(64 * np.array(v)) for i, v in [*rows, odd[-1]]}
    for i in (i for i in whole if i % 20 == 0):
        assert got[i] == sorted((-int(whole[i] @ v), j) for j, v in whole.items() if j != i)[:7]
    few = vectors.where("id < 3")
    assert topk.exact_top_k(few, few, 7).count() == 6
    assert topk.exact_top_k(few.where("false"), few, 7).count() == 0


def test_top_k_never_broadcasts_vectors(spark):
    rows = spark.range(200).select("id", F.array((F.col("id") % 7), F.lit(1).cast("long")).alias("vector"))
    found = topk.exact_top_k(rows.where("id % 20 = 0"), rows, 3)
    first = [(r.rank, r.vec_id, r.score) for r in found.where("query_id = 20").orderBy("rank").collect()]
    assert first == [(1, 6, 37), (2, 13, 37), (3, 27, 37)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline(spark, data_root, folder):
    from cohortlens.llm.shared import read_table, written

    docs = read_table(spark, f"{data_root}/{folder}", "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, f"{data_root}/{folder}"), "stage")
        assert docs.columns == columns and docs.count()
    last = corpus_pipeline.STAGES[-1][1](spark, docs, f"{data_root}/{folder}")
    assert last.count() == docs.count()


def test_pipeline_without_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
