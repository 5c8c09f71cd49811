"""Mixing, packing, toxicity, pages, URLs and the pipeline on small inputs made for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.llm import html_text, jobs, mixing, packing, simhash, toxicity, url_rules
from riskloom.llm.common import word_count


def n_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def plain_targets(sizes: list[int], weights=(5, 2, 1), most=3) -> list[float]:
    """Budgets by handing out the excess again and again."""
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    target, left = [0.0] * len(sizes), float(sum(sizes))
    for _ in range(200):
        open_ = [i for i, s in enumerate(sizes) if target[i] < most * s]
        share = left / sum(weight[i] for i in open_) if open_ else 0
        for i in open_:
            target[i] = min(most * sizes[i], target[i] + share * weight[i])
        left = sum(sizes) - sum(target)
    return target


@pytest.mark.parametrize("root", ["small_root", "odd_root"])
def test_mix_reaches_its_targets(spark, request, root):
    docs = spark.read.parquet(request.getfixturevalue(root) + "/documents.parquet").withColumn("size", F.lit("x"))
    rows = mixing.mix_sources(docs).collect()
    texts = docs.select("source", "text").collect()
    sizes = defaultdict(int)
    for source, text in texts:
        sizes[source] += n_words(text)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    expected = Counter((sizes[s], round(t, 3)) for s, t in zip(order, plain_targets([sizes[s] for s in order]), strict=True))
    assert len(rows) == len(texts)
    assert {(r["source_size"], round(r["target"], 3)) for r in rows} == set(expected)
    taken, largest = Counter(), Counter()
    for r in rows:
        key = r["source_size"], round(r["target"], 3)
        assert r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
        taken[key] += r["taken"]
        largest[key] = max(largest[key], r["size"])
    assert all(abs(taken[k] - k[1] * n) <= largest[k] * n / 2 + 1 for k, n in expected.items())
    again = mixing.mix_sources(docs.orderBy("text")).collect()
    assert sorted((r["row_key"], r["taken"]) for r in again) == sorted((r["row_key"], r["taken"]) for r in rows)


def test_word_count(spark):
    texts = [None, "", " ", "a", " a\u00a0b\x0b\x0cc\r\n", "\U0001F600x y\x1fz", "x" * 100_000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(word_count(F.coalesce("text", F.lit("")))).collect()
    assert [r[0] for r in rows] == [n_words(t) for t in texts]


def test_boundaries_are_optimal():
    draw = np.random.default_rng(0)
    for _ in range(20):
        cells = np.sort(draw.choice(np.arange(1, 100), 8, replace=False))
        counts = draw.integers(1, 50, 8)
        padded = lambda bounds: sum(n * min(b for b in bounds if b >= c) for c, n in zip(cells, counts, strict=True))
        least = min(padded([*chosen, cells[-1]]) for chosen in combinations(cells[:-1], 2))
        bounds = packing.best_boundaries(cells, counts, 3)
        assert padded(bounds) == least and len(bounds) <= 3


def test_packing(spark, odd_root):
    docs = spark.read.parquet(odd_root + "/documents.parquet").withColumn("bucket", F.lit(1))
    rows = packing.pack_documents(docs, buckets=5, batch_words=3000, shard_rows=50).collect()
    assert sorted(r["n_words"] for r in rows) == sorted(n_words(t) for (t,) in docs.select("text").collect())
    batches = defaultdict(list)
    for r in rows:
        assert r["padding"] == r["padded_to"] - r["n_words"] >= 0
        batches[r["bucket"], r["batch"]].append(r["padded_to"])
    assert all(len(b) == 1 or sum(b) <= 3000 for b in batches.values())
    for bucket, last in {b: max(n for c, n in batches if c == b) for b, _ in batches}.items():
        room = max(1, 3000 // batches[bucket, last][0])
        assert all(len(batches[bucket, n]) == room for n in range(last))
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_toxicity_on_held_out_rows(spark, medium_root):
    scored = jobs.toxicity_scores(spark, medium_root).join(spark.read.parquet(medium_root + "/labels.parquet"), "doc_id")
    rows = [(r["score"], r["toxic"]) for r in scored.where("held_out").collect()]
    pairs = [(a > b) + (a == b) / 2 for a, x in rows if x == 1 for b, y in rows if y == 0]
    assert np.mean(pairs) > 0.9
    odd = spark.createDataFrame([(None, None, "s"), (1, "", "s"), (2, "word " * 50_000, "s")], "doc_id long, text string, score string")
    model = toxicity.train_toxicity(spark.read.parquet(medium_root + "/documents.parquet"), spark.read.parquet(medium_root + "/labels.parquet"))
    assert all(0 <= r["score"] < 0.5 for r in toxicity.score_toxicity(odd, model).collect())
    none = toxicity.train_toxicity(odd, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r["score"] for r in toxicity.score_toxicity(odd, none).collect()} == {0.0}


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t='</p>';</script></head><body>{body}</body></html>"


def test_main_text():
    text = lambda html, template=(): html_text.main_text(html_text.parse_page(html), template)
    assert text(None) == text("") == text("<p>") == ""
    assert text(page("<nav><a>Menu</a></nav><article><h1>A &amp; b</h1><p>x<b>y</b>\n z<br>w<p>next</article>"
                     "<section class='comments'><article>me too</article></section><footer>f</footer>")) == "A & b xy z w next"
    assert text(page("<div class=ad>buy</div><p><b>open<p>two &eacute;&#8364;</p><form>q<input></form><aside>s</aside>")) == "open two é€"
    assert text("plain &lt;text&gt; only") == "plain <text> only"


@pytest.mark.parametrize("body", [
    "<div class='content has-sidebar'><article>Own text</article></div>", "<div class='no-sidebar'>Own text</div>",
    "<article class='post category-social tag-search'>Own text</article>", "<main id=search class=social>Own text</main>",
    "<div class='page sidebar'><article>Own text<div class=share>x</div></article></div>",
    "<main><div class=widget><article>Own text</article></div></main>", "<div class=promo><main>Own text</main></div>",
    "<article>Own text</article><div class=comments><article>me too</article></div>"])
def test_names_do_not_hide_the_article(body):
    assert html_text.main_text(html_text.parse_page(page(body + "<div class='ad wide'>buy</div>"))) == "Own text"


@pytest.mark.parametrize("body", [
    "<form action=x><div>Menu</div><div class=content>Own text <p>and more of it</p></div><input></form>",
    "<form><article>Own text <p>and more of it</p></article></form><form>Log in</form>",
    "<div>Own text <p>and more of it</p></div><div class=comments-area><article class=comment>First comment, longer than the text itself</article></div>",
    "<div>Own text <p>and more of it</p></div><article class='comment even'>One comment</article>",
    "<div>Own text <p>and more of it</p></div>" + "".join(f"<div class='{c}'>Other</div>" for c in
        ("comment-list", "ad-slot", "nav-menu", "site-header", "cookie-banner", "related_posts")),
    "<div class=entry-header>Own text</div><p>and more of it</p><div class=site-footer>Other</div>",
    "<div class=widget-area>Own text <p>and more of it</p></div>",
    "<div class=widget>Own text <p>and more of it</p></div>",
    "<p>Own text <button><div>Buy now</div></button><noscript><p>Enable JS</p></noscript><select><option><div>One</div></select> <p>and more of it",
])
def test_parts_around_the_article(body):
    found = html_text.main_text(html_text.parse_page(page(body)))
    assert found.removeprefix("Menu ") == "Own text and more of it"


def test_generated_pages():
    """Pages from random parts, each with known text: only the article's blocks come out, in order."""
    draw = np.random.default_rng(3)
    other = ["<nav>x</nav>", "<form>x<input></form>", "<div class=comment-list><article>x y z</article></div>", "<div class='ad-slot wide'>x</div>",
             "<aside><p>x</aside>", "<div id=cookie-banner>x</div>", "<footer>x</footer>", "<section class=comments><div>x</div></section>"]
    wrappers = ["<article class='post tag-search'>{}</article>", "<main>{}</main>", "<div class=content>{}</div>", "<form>{}</form>",
                "<div class='page has-sidebar'>{}</div>", "<div class=main-content><article>{}</article></div>"]
    for n in range(200):
        blocks = [f"Block {n} {i} with some words of its own" for i in range(1, int(draw.integers(2, 6)))]
        inner = "".join(f"<{t}>{b}</{t}>" for t, b in zip(draw.choice(["p", "div", "h2", "blockquote"], len(blocks)), blocks, strict=True))
        around = [[other[int(i)] for i in draw.integers(0, len(other), 2)] for _ in range(2)]
        body = "".join(around[0]) + wrappers[int(draw.integers(len(wrappers)))].format(inner) + "".join(around[1])
        assert html_text.main_text(html_text.parse_page(page(body))) == " ".join(blocks), body


def test_template_is_removed_per_host(spark):
    rows = [(i, f"http://a.org/{i}", page(f"<div>Everywhere</div><div>Own {i}</div>")) for i in range(12)]
    rows += [(20, "http://b.org/", page("<div>Everywhere</div>")), (21, None, None), (None, "x", "plain"), (20, "http://b.org/", page("<div>Everywhere</div>"))]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r["page_id"] if r["page_id"] is not None else -1, r["text"]) for r in found) == sorted(
        [(i, f"Own {i}") for i in range(12)] + [(20, "Everywhere")] * 2 + [(21, ""), (-1, "plain")])


def test_copies_of_an_article_keep_its_parts(spark):
    article = "<h1>Title</h1><div>First part</div><ul><li>Second part</li></ul>"
    rows = [(i, f"http://a.org/{i}", page(f"<nav>{i}</nav><article>{article}</article>")) for i in range(15)]
    rows += [(i, f"http://b.org/{i}", page(f"<nav>{i}</nav><div>{article}</div>")) for i in range(15, 30)]
    rows += [(i, f"http://a.org/{i}", page(f"<article><p>Own {i}</p><div>Join us</div></article>")) for i in range(30, 45)]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {
        i: "Title First part Second part" if i < 30 else f"Own {i}" for i in range(45)}


def test_url_rules(spark):
    def plain(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [r for r in jobs.SITE_RULES if (f".{host}").endswith("." + r.name.partition("/")[0]) and path.startswith("/" + r.name.partition("/")[2])]
        best = max(fits, key=lambda r: len(r.name), default=None)
        return host, path, best and best.name, best and best.verdict

    urls = [None, "", "x", "http://", "HTTP://A.Example.NET/en/1?q=/de/", "http://example.net/en", "ftp://net/", "http://xnet/", "http://a.net",
            "http://a.com/x.net/", "http://example.com/de/#/fr/", "https://m.org/fr/\n", "http://É.org/FR/", "a://b://c.net/", "http://cheap-pills.example.com/en/",
            "http://pillsbury.example.com/", "http://example.com/pills/"]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    unwanted = [url_rules.host_word_rule("pills")]
    rows = {r["page_id"]: r for r in url_rules.judge_urls(pages, jobs.SITE_RULES, unwanted).collect()}
    for i, url in enumerate(urls):
        host, path, rule, verdict = plain(url)
        assert (rows[i]["host"], rows[i]["path"], rows[i]["rule"]) == (host, path, rule), url
        assert rows[i]["verdict"] == (verdict or ("block" if url and "//cheap-pills" in url else "allow"))


def test_pipeline(spark, odd_root):
    docs = spark.read.parquet(odd_root + "/documents.parquet").withColumn("row_key", F.lit("own"))
    extra = docs.limit(1).select(F.lit(None).cast("long").alias("doc_id"), *docs.columns[1:]).withColumn("text", F.lit("no id, twice"))
    docs = docs.union(extra).union(extra)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_root)
        assert kept.columns == docs.columns
        if name == "exact dedup":
            before, after = ([" ".join(re.split(r"[\x20\x09-\x0D]+", r["text"] or "")) for r in rows.collect()] for rows in (docs, kept))
            assert sorted(after) == sorted(set(before))
        if name == "near dedup":
            assert kept.count() == simhash.near_duplicate_groups(docs).select("component_id").distinct().count()
        docs = corpus_pipeline.stored(kept, "test", narrow=False)
        assert docs.count() > 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, odd_root).count() == docs.count()
