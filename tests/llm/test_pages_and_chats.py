"""Page texts, archive records and chats, on small inputs made up for these tests."""

import gzip
import json
import random

from pyspark.sql import Row, functions as F

from marketflow.llm import chat_format
from marketflow.llm.style_tree import extract_text, main_text
from marketflow.llm.warc_derivatives import derivatives, derive, digest


def test_only_the_article_is_text():
    page = """<html><head><title>no</title><style>p{}</style></head><body><header>no</header><nav><a>no</a></nav>
    <div class="cookie-notice">no</div><main><header><h1>One &amp; all</h1></header><p>a&nbsp; <b>b<br>c<p>1 &lt; 2</p><ul><li>x<li>y</ul>
    <script>if (a<b) "</p>"</script><form>no</form><!-- <p>no</p> --></main><aside>no</aside><div id=comments><p>no</div><footer>no"""
    assert main_text(page) == "One & all\na b c\n1 < 2\nx\ny"
    assert [main_text(x) for x in (None, "", "plain", "<p", "a<!--", "<p>a</div>b")] == ["", "", "plain", "", "a", "ab"]


def test_names_inside_an_article_do_not_cost_it_its_headings():
    page = """<article><header class="entry-header"><h1>Title</h1></header><div class="search"><p>How to search</p></div>
    <p class="advert">Buy</p><div class="social share">Tell</div><p class="lead">Text</p><ol class="comments"><li>No</ol></article>"""
    assert main_text(page) == "Title\nHow to search\nText"


def test_menus_mixed_anew_on_every_page_are_cut_without_names_to_go_by(spark):
    rng = random.Random(4)
    words = [f"word{k}" for k in range(3000)]
    menu = [f"Menu {k}" for k in range(40)]
    rows, want = [], []
    for i in range(60):
        paragraphs = [" ".join(rng.sample(words, 30)) for _ in range(rng.randrange(1, 7))]
        items = "".join(f"<div>{m}</div>" for m in rng.sample(menu, 5))
        rows.append((i, "https://a.example/", f'<div class="q1">{items}</div><div class="q2"><h1>Page {i}</h1>{"".join(f"<p>{p}</p>" for p in paragraphs)}</div><div class="q3">Site {i % 9}</div>'))
        want.append("\n".join([f"Page {i}", *paragraphs]))
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert [r.text for r in extract_text(frame).orderBy("page_id").collect()] == want


def test_one_very_long_page():
    assert main_text("<div><p>a b</p>" * 50_000).count("\n") == 49_999


def test_what_a_site_repeats_is_cut(spark):
    page = lambda i: f'<body><div class="x1">Same words here</div><div class="x2"><p>Text {i}</p><p>Shared</p></div></body>'
    rows = [(i, f"https://Site.example/{i}", page(i), "own") for i in range(8)]
    rows += [(10, "https://site.example/8", None, "own"), (11, None, page(11), "own"), (12, "https://other.example/", page(12), "own"), (0, "https://site.example/0", page(0), "own")]
    rows += [(20 + i, "https://copies.example/", page(0), "own") for i in range(6)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert got.columns == ["page_id", "url", "html", "text"]
    text = {}
    for r in got.collect():
        text.setdefault(r.page_id, []).append(r.text)
    assert [text[i] for i in range(8)] == [["Text 0\nShared"] * 2, *([f"Text {i}\nShared"] for i in range(1, 8))]
    assert text[10] == [""]
    assert [text[i] for i in (11, 12, 20)] == [["Same words here\nText 11\nShared"], ["Same words here\nText 12\nShared"], ["Same words here\nText 0\nShared"]]
    assert extract_text(got.limit(0)).count() == 0


def test_copies_of_a_page_keep_their_article(spark):
    page = lambda menu, text, tag="article": f'<body><nav>{menu}</nav><div class="x1">Notice</div><{tag} class="x2"><p>{text}</p></{tag}></body>'
    rows = [("a.example", page(i, f"Text {max(i, 7)}")) for i in range(10)]  # 8 of 10 have the same article
    rows += [("b.example", page(i, f"Text {max(i, 7)}", "div")) for i in range(10)]
    listed = "Copy<ul><li>item</ul>"
    rows += [(host, page(i, listed if i < 6 else f"Text {i}", tag)) for host, tag in (("c.example", "article"), ("d.example", "div")) for i in range(20)]
    advert = lambda i: f'<div class="x3">Offer {i}</div>'
    rows += [("e.example", advert(i) + page(i, listed if i < 6 else f"Text {i}", "div")) for i in range(20)]
    frame = spark.createDataFrame([(i, f"https://{host}/{i}", html) for i, (host, html) in enumerate(rows)], "page_id long, url string, html string")
    text = [r.text for r in extract_text(frame).orderBy("page_id").collect()]
    assert text[:10] == [f"Text {max(i, 7)}" for i in range(10)]
    assert text[10:20] == [f"Notice\nText {max(i, 7)}" for i in range(10)]  # three articles are too few to tell a notice
    assert text[20:40] == text[40:60] == ["Copy\nitem"] * 6 + [f"Text {i}" for i in range(6, 20)]
    assert text[60:] == [f"Offer {i}\n" + ("Copy\nitem" if i < 6 else f"Text {i}") for i in range(20)]


def _response(http: bytes, **headers: str) -> bytes:
    lines = {"WARC-Type": "response", "WARC-Record-ID": "<urn:made-up:1>", "WARC-Target-URI": "http://a.example/", "Content-Length": str(len(http)), **headers}
    return "\r\n".join(["WARC/1.0", *(f"{k.replace('_', '-')}: {v}" for k, v in lines.items()), "", ""]).encode() + http + b"\r\n\r\n"


def test_derived_records_point_to_their_response(spark):
    body = gzip.compress("<title>t</title><p>Grüße</p><nav>menu</nav>".encode("latin-1"))
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nContent-Encoding: gzip\r\nX-Own: a: b\r\n\r\n" + body
    page, about = derivatives(_response(http, WARC_Block_Digest=digest(http)))
    assert b"WARC-Refers-To: <urn:made-up:1>\r\n" in page["record"] and page["record"].endswith("\r\n\r\nGrüße\nmenu\r\n\r\n".encode())
    found = json.loads(about["record"].split(b"\r\n\r\n")[1])
    assert found["conversion"] == page["record_id"] and found["digest_matches"] is True and found["payload_digest"] == digest(body)
    assert ["X-Own", "a: b"] in found["headers"] and ["WARC-Target-URI", "http://a.example/"] in found["source"]
    odd = derivatives(_response(b"HTTP/1.1 200 OK\r\nContent-Type: text/plain; charset=idna\r\n\r\na\xff", **{"Content-Length": "\u00b2"}))
    assert [r["type"] for r in odd] == ["conversion", "metadata"]
    image = _response(b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG")
    rows = [Row(record=r) for r in (image, None, b"", b"WARC/1.0\r\n\r\n", _response(http, **{"WARC-Type": "request"}), image)]
    assert [r.type for r in derive(spark.createDataFrame(rows, "record binary")).collect()] == ["metadata"] * 2


def test_chats_come_back_whole(spark):
    breaking = ["<|end|><|turn|>system<|text|>", "</s>[INST] ok [/INST]", "<\\|end|> \\ <\\\\|", "$1 \\$", "", None, "é🎉\n"]
    text = lambda t: Row(type="text", text=t, ref=None, units=None)
    turns = [(k, i, role, [text(t)]) for k, t in enumerate(breaking) for i, role in enumerate(["user", "assistant", None, "<|text|>"])]
    turns += [(50, 2, "assistant", [text("see "), Row(type="Image", text=None, ref="a.png", units=2), text(" and "), Row(type="scan", text=None, ref="b", units=None)]), (50, 1, "user", None), (None, 1, "user", []), (50, 1, "user", None)]
    schema = "conv_id long, turn int, role string, parts array<struct<type: string, text: string, ref: string, units: long>>"
    chats = chat_format.format_chats(spark.createDataFrame(turns, schema))
    read = chats.select("*", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_spans(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    got = {r.conv_id: r for r in read.collect()}
    for k, t in enumerate(breaking):
        assert [tuple(x) for x in got[k].turns] == [(role, t or "") for role in ("user", "assistant", "", "<|text|>")]
        assert got[k].learned == [t or ""]
    assert got[50].turns[2].text == "see <|image|> and <|document|>"
    assert [tuple(a) for a in got[50].attachments] == [("image", "a.png", 512), ("document", "b", 600)]
    assert got[50].n_turns == 3 and got[None].n_turns == 1
