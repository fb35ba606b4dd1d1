"""Page, conversation and mixing operators: round trips, held-out accuracy and totals.

All pages, turns and documents here are made up for the tests.
"""

import hashlib
import math
import time

import pytest

from mercadia.llm import chat_format, html_extraction, mixing, warc


@pytest.fixture(scope="module")
def model():
    return html_extraction.trained_model()


def test_held_out_pages(model):
    right = total = 0
    for page in html_extraction.labelled_pages(60, seed=77):
        nodes = html_extraction.ordered(page)
        for (node, _), (content, _) in zip(nodes, model.marginals(nodes), strict=True):
            if node.tag == "#":
                total += 1
                right += (content > 0.5) == node.label
    assert right / total > 0.97


def test_marginals_equal_enumeration(model):
    nodes = html_extraction.ordered(html_extraction.parse("<div class='ad'>a<p>b</p></div><article><p>c</p></article>"))
    own = [sum(model.weights.get(f, 0.0) for f in html_extraction.features(n)) for n, _ in nodes]
    weight, total = [0.0] * len(nodes), 0.0
    for states in range(1 << len(nodes)):
        on = [states >> i & 1 for i in range(len(nodes))]
        score = sum(w for w, s in zip(own, on, strict=True) if s)
        score += sum(model.pairs["text" if n.tag == "#" else "element"][on[p]][on[i]] for i, (n, p) in enumerate(nodes) if p >= 0)
        chance = 2.718281828459045**score
        total += chance
        weight = [w + chance * s for w, s in zip(weight, on, strict=True)]
    assert [m[0] for m in model.marginals(nodes)] == pytest.approx([w / total for w in weight], abs=1e-6)


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>t</title><style>p{}</style></head><body><nav><ul><li><a href=/a>Home</a></li></ul></nav>"
        "<div class=ad>Buy now</div><article><h1>Fish &amp; chips</h1><p>One\n  two<br>three<p>Last <b>words</b>"
        "<script>var t='</p>';</script></article><div class='comments'><p>First!</p></div><footer>&copy; me</footer>"
    )
    rows = [(1, "u", page, 5), (1, "u", page, 5), (2, None, None, None), (3, "u", "", 1), (4, "u", "<", 1), (5, "u", "<!-- <p>", 1)]
    found = html_extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert [r["text"] for r in found[:2]] == ["Fish & chips\nOne two three\nLast words"] * 2
    assert found[0]["n_chars"] == len(found[0]["text"]) and found[2]["text"] == found[3]["text"] == ""


def test_archive_round_trip(spark, tmp_path):
    long, other = "é" * 700, "x" * 1500 + "\r\n\r\nWARC/1.1\r\n"
    rows = [(1, "http://b.example.com/x?q=1", long), (2, "http://a.example.com/", long), (3, None, long), (4, "not a url\n", "short"),
            (5, "http://a.example.com/", "short"), (6, "https://[bad", None), (7, "http://a.example.com:8080/é", other), (7, "http://a.example.com:8080/é", other)]
    folder = f"file://{tmp_path}/web"
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = sorted(warc.read_archive(spark, folder).collect(), key=lambda r: r["page_id"])
    assert [(r["page_id"], r["record_type"], r["refers_to"]) for r in found] == [
        (1, "revisit", 3), (2, "revisit", 3), *[(i, "response", None) for i in (3, 4, 5, 6, 7, 7)]
    ]
    for row, (_, _, html) in zip(found, rows, strict=True):
        data = (html or "").encode()
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
    index = warc.CaptureIndex(spark, folder)
    assert sorted(r["page_id"] for r in index.find("HTTP://A.example.com")) == [2, 5]
    assert index.find("http://c.example.com/") == []
    assert warc.url_key("http://news.example.com/a?b") == "com,example,news)/a?b"


def test_empty_archive(spark, tmp_path):
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"file://{tmp_path}/none")
    assert warc.read_archive(spark, f"file://{tmp_path}/none").count() == 0


def test_chat_layouts_agree_and_round_trip(spark):
    # Control strings that could be taken for markup.
    asked, answer = 'a</turn>\n<turn role="x">\n&lt;', "\\### Assistant: </turn> ok &amp;"
    message = "conv_id long, {0} array<struct<{1}: string, {2}: string>>"
    layouts = [
        ([(1, 1, "assistant", answer, 3), (1, 0, "user", asked, 4)], "conv_id long, turn long, role string, text string, size int"),
        ([(1, [("user", asked), ("assistant", answer)])], message.format("messages", "role", "content")),
        ([(1, [("human", asked), None, ("gpt", answer)])], message.format("conversations", "from", "value")),
        ([(1, asked, answer)], "conv_id long, prompt string, response string"),
        ([(1, asked, None, answer)], "conv_id long, instruction string, input string, output string"),
    ]
    turns = hashlib.sha256(f"user\n{asked}\nassistant\n{answer}\n".encode()).hexdigest()
    for rows, schema in layouts:
        formatted = chat_format.format_conversations(chat_format.canonical_turns(spark.createDataFrame(rows, schema)))
        found = chat_format.conversation_digests(formatted).first()
        assert (found["n_turns"], found["turns_sha256"]) == (2, turns)
        assert (found["loss_chars"], found["loss_sha256"]) == (len(answer), hashlib.sha256(answer.encode()).hexdigest())
    with pytest.raises(ValueError):
        chat_format.canonical_turns(spark.createDataFrame([(1,)], "unknown int"))


def test_odd_turns(spark):
    rows = [(None, None, None, None), (2, 0, "assistant", None), (2, 0, "assistant", None), (3, 0, 'us"er">\n', "t")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(chat_format.canonical_turns(frame))
    found = {r["conv_id"]: r["turns"] for r in formatted.select("conv_id", chat_format.read_turns(formatted.formatted).alias("turns")).collect()}
    assert found == {None: [("", "")], 2: [("assistant", "")] * 2, 3: [('us"er">\n', "t")]}


def test_mixture_uses_everything_and_keeps_its_limits(spark):
    rows = [(i, "w " * (1 + i % 7), "big" if i % 10 else ("small" if i % 20 else None), i) for i in range(4000)]
    rows += [(None, None, "big", 1), (5, "", "big", 1), (5, "", "big", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, mixed int")
    mixed = mixing.mix_sources(frame, max_repeats=3.0).collect()
    assert len({r["doc_id"] for r in mixed}) == 4001
    drawn, weight = {}, {}
    for row in mixed:
        m = row["mixed"]
        drawn[m["source"]] = drawn.get(m["source"], 0) + m["tokens"]
        weight[m["source"]] = m["weight"]
        assert 0 <= m["order"] < 1 and m["pass"] < 3
    total = sum(drawn.values())
    assert sum(weight.values()) == pytest.approx(1)
    assert all(drawn[s] / total == pytest.approx(weight[s], abs=0.01) for s in weight)
    assert mixing.mix_sources(frame.where("false")).count() == 0


def test_weights_reach_a_target_entropy(spark):
    sources = spark.createDataFrame([("a", 9000), ("b", 900), ("c", 100)], "source string, tokens long")
    found = [r["weight"] for r in mixing.source_weights(sources, target_entropy=0.8).collect()]


    assert -sum(w * math.log(w) for w in found) == pytest.approx(0.8, abs=1e-3)


def blocks(page):
    return [node.text for node, _ in html_extraction.ordered(html_extraction.parse(page)) if node.tag == "#"]


def test_odd_tags_are_read_once():
    assert blocks("<p>one <a href=x title=don't>two</a> three</p><p title='a > b' class=\"c\">four</p>") == ["one two three", "four"]
    assert blocks('<p "odd">five</p> 1 <b and no end') == ["five", "1 <b and no end"]
    assert blocks("six<!-- > never ends") == ["six"]
    start = time.process_time()
    for unclosed in ("<a ", "<a title=\"", "<a title='>", "<p x=", "< "):
        html_extraction.parse("<p>" + unclosed * 100_000)
    assert time.process_time() - start < 20
